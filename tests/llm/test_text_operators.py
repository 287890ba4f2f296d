"""The text operators against brute force and exact round trips on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import math
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cadence.llm import conversations, decontamination, jaccard_join, katz, language, mixing, personal_data, quality, token_files, warc
from cadence.llm.common import stored, work_folder
from cadence.llm.huffman import Codebook, code_lengths
from cadence.sources.versions import names_in

WORDS = "the of and river stone light under green cloud seven paper table morning winter letter".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def made_up_documents(spark, folder):
    """Made-up rows: copies, near copies, null and empty texts, repeated and null ids."""
    random = np.random.default_rng(5)
    long = [" ".join(random.choice(WORDS, 60)) for _ in range(12)]
    texts = [*long, long[0], long[1] + " extra", long[1].upper(), None, "", "   ", "one", "one two", "12 ☃ 34", "a " * 5000]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 1, "x") for i, t in enumerate(texts)]
    rows += [rows[3], (None, long[2], None, None, None, None)]
    return stored(spark.createDataFrame(rows, DOCS), f"{folder}/documents"), rows


@pytest.fixture(scope="module")
def documents(spark):
    folder = work_folder(spark, "made-up")
    return *made_up_documents(spark, folder), folder


def words(text):
    return (text or "").encode().lower().split()


def test_archives_round_trip_in_any_ranges(spark):
    """Payloads are made up; some hold gzip magic, some are equal, one id repeats."""
    folder = work_folder(spark, "archives")
    rows = [(i % 17 if i % 5 else None, None if i % 7 == 0 else f"http://a b/{i}", None if i % 3 == 0 else "p\x1f\x8b\x08" * (i % 4)) for i in range(50)]
    pages = stored(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{folder}/pages")
    archives = warc.write_archives(warc.mark_revisits(pages, folder), f"{folder}/a", level=0)
    want = Counter(base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for _, _, h in rows)
    for size in (17, 300, 1 << 20):
        found = warc.read_archives(archives, size).collect()
        assert Counter(r.payload_digest for r in found) == want and all(r.intact for r in found)
        assert Counter(r.payload_digest for r in found if r.record_type == "response") == dict.fromkeys(want, 1)


def test_snapshots_collapse(spark):
    """Made-up chat turns: 1 grows into 2, 3 equals 2, 4 differs, 5 is longer than a block."""
    a, b, c = ("user", "hi"), ("assistant", None), ("user", "<|bye")
    chats = {1: [a, b], 2: [a, b, c], 3: [a, b, c], 4: [a, c], 5: [("user", str(i)) for i in range(150)], 6: [("user", str(i)) for i in range(149)], None: [a]}
    rows = [(k, i, *t) for k, v in chats.items() for i, t in enumerate(v)]
    turns = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string")
    kept = conversations.maximal_conversations(turns, work_folder(spark, "chats"))
    assert {tuple(r) for r in kept.collect()} == {(2, 3, 2), (4, 2, 1), (5, 150, 1)}
    parts = conversations.render(turns, kept).collect()
    assert len([r for r in parts if r.conv_id == 5]) == 3
    assert [r.text for r in parts if r.conv_id == 4] == ["<|im_start|>user\nhi<|im_end|>\n<|im_start|>user\n< |bye<|im_end|>\n"]


def test_mix_meets_targets(spark, documents):
    docs, rows, folder = documents
    found = mixing.schedule(docs, work_folder(spark, "mix")).collect()
    assert len(found) == len(rows) and sum(r.size for r in found) == sum(len(words(r[1])) for r in rows)
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in found))
    for source, target in targets.items():
        assert sum(r.taken for r in found if r.source == source) == pytest.approx(target, abs=1)
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    assert mixing.mix_documents(docs, work_folder(spark, "mix")).columns == docs.columns


def test_language_of_held_out_texts(spark):
    """Two made-up languages and a text that switches between them."""
    random = np.random.default_rng(1)
    words_of = {"x": ["kala", "mina", "tolu", "sema", "rako"], "y": ["über", "strich", "wurf", "schnäk", "brecht"]}
    texts = [(" ".join(random.choice(v, 40)), k) for k, v in words_of.items() for _ in range(30)]
    model = language.fit([t for t, _ in texts], [k for _, k in texts])
    rows = [(1, "tolu kala sema mina"), (2, "brecht wurf strich"), (3, None), (4, "12 ☃ !"), (5, "kala mina " * 90_000)]
    found = language.predict(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "x", 2: "y", 3: "und", 4: "und", 5: "x"}
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_are_drawn_in_equal_numbers(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_TEXTS", 5)
    monkeypatch.setattr(language, "fit", lambda texts, labels: (texts, labels))
    docs = spark.range(900).selectExpr("id as doc_id", "concat('word ', id) as text", "if(id < 3, 'x', if(id < 40, 'y', 'z')) as lang")
    texts, labels = language.learn(docs)
    assert Counter(labels) == {"x": 3, "y": 5, "z": 5} and len(set(texts)) == 13
    assert language.learn(docs.repartition(7)) == (texts, labels)


def test_predicted_languages_replace_columns_of_their_names(spark):
    docs = spark.createDataFrame([(1, "a b", "old", 7)], "doc_id long, text string, lang_pred string, score int")
    model = language.fit(["a b a b", "c d c d"], ["x", "y"])
    found = language.predict(docs, model).collect()
    assert [(r.doc_id, r.lang_pred) for r in found] == [(1, "x")] and 0.5 < found[0].score <= 1


def test_repeated_phone_number_is_found():
    """The number is made up; its second form has no country code."""
    samples = [f"room {i % 40} of 2024, call +1 (0{i}) 555-7{i} or m{i}@a{i % 9}.com in {i % 12} days" for i in range(100, 400)]
    field = personal_data.fit(samples)
    text = "Call +1 (017) 555-7713 now, later 555-7713 too, not room 12."
    found = personal_data.nodes(text, personal_data.pattern_spans(text))
    belief = field.beliefs(*personal_data.graph([(text, found)]))
    assert [int(b.argmax()) for b in belief] == [4, 4, 0]


def test_all_repeats_of_a_phone_number_are_found():
    """The numbers are made up: phone numbers, one in full once and 50 times in short, and repeated part numbers."""
    samples = [
        f"room {i % 40} of 2024, call +1 (0{i}) 555-7{i}, part 201-4{i} fits 201-4{i} and 201-4{i} in {i % 12} days"
        for i in range(100, 400)
    ]
    field = personal_data.fit(samples)
    short = " ".join("in room 12 of 2024 ask 555-7713 for 3 days" for _ in range(50))
    parts = short.replace("555-7713", "201-4713")
    for text in (f"Call +1 (017) 555-7713 now, {short} {parts}", f"{parts} {short}, so call +1 (017) 555-7713 now"):
        found = personal_data.nodes(text, personal_data.pattern_spans(text))
        belief = field.beliefs(*personal_data.graph([(text, found)]))
        phones = ["555-7713" in text[start:end] for start, end, _ in found]
        assert sum(phones) == 51 and [bool(b[4] >= personal_data.SURE) for b in belief] == phones


def test_quality_measures_and_binomial_bound(spark, documents):
    docs, rows, _ = documents
    found = {(r.doc_id, r.n_words): r for r in quality.text_measures(docs.select("doc_id", "text")).collect()}
    for doc_id, text, *_ in rows:
        own = (text or "").encode().split()
        grams = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        again = {j for i in range(len(own) - 7) if grams[tuple(own[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert found[doc_id, len(own)].n_repeat_words == len(again)
    most = spark.sql(f"select {quality.allowed_rejections('700L', 0.01, '0.05D')} as k").first().k
    tail = [sum(math.comb(700, i) * 0.01**i * 0.99 ** (700 - i) for i in range(k + 1)) for k in (most, most + 1)]
    assert tail[0] <= 0.05 < tail[1]


@pytest.mark.parametrize("n, percent", [(3, 90), (2, 60)])
def test_jaccard_components_match_brute_force(spark, documents, n, percent):
    docs, rows, _ = documents
    keyed = stored(docs.where("doc_id is not null").select("doc_id", "text").distinct(), f"{work_folder(spark, 'j')}/in")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(keyed, work_folder(spark, "j"), n, percent).collect()}
    sets, parent = {}, {}
    for doc_id, text, *_ in rows:
        w = words(text)
        if doc_id is not None:
            sets[doc_id] = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
            parent[doc_id] = doc_id
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * max(1, len(sets[a] | sets[b])):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    assert found == {d: (len(s), parent[d]) for d, s in sets.items()}


@pytest.mark.parametrize("n, percent, length", [(3, 90, 11), (5, 80, 8), (5, 80, 9)])
def test_short_text_links_with_its_copy_of_one_word_more(spark, n, percent, length):
    """Made-up texts of different words, each with a longer copy."""
    texts = [" ".join(f"{t}w{i}" for i in range(length + more)) for t in range(20) for more in (0, 1)]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{work_folder(spark, 'short')}/in")
    found = jaccard_join.jaccard_components(docs, work_folder(spark, "short"), n, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(40)}


@pytest.mark.parametrize("percent", [70, 90])
def test_links_within_a_large_group_of_near_copies(spark, percent):
    """Made-up copies of one text, with edits that some of them share, and unlike its centre."""
    random = np.random.default_rng(percent)
    base = [f"w{i}" for i in range(80)]
    texts = []
    for _ in range(40):
        family = list(base)
        for at in random.choice(80, random.integers(0, 9), replace=False):
            family[at] = f"x{random.integers(30)}"
        for _ in range(random.integers(1, 7)):
            own = list(family)
            for at in random.choice(80, random.integers(0, 4), replace=False):
                own[at] = f"y{random.integers(30)}"
            texts.append(" ".join(own[random.integers(0, 4):]))
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    parent = list(range(len(sets)))
    for _ in range(12):
        for a, one in enumerate(sets):
            for b in range(a):
                if 100 * len(one & sets[b]) >= percent * len(one | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{work_folder(spark, 'near')}/in")
    found = jaccard_join.jaccard_components(docs, work_folder(spark, "near"), 3, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(parent))
    assert len(set(parent)) > 1


def test_similar_sets_share_a_combination_and_a_common_passage_is_none():
    """Made-up hashes: copies with as many differences as allowed, and sets that share a tenth."""
    random = np.random.default_rng(3)
    made = lambda size: random.integers(-(1 << 63), 1 << 63, size)
    for percent in (60, 80, 90):
        for size in (4, 9, 15, 16, 40, 63, 64, 250, 500):
            one = made(size)
            kept = -(-percent * size // 100)
            for other in (one[:kept], np.concatenate([one, made(100 * size // percent - size)])):
                found = [set(jaccard_join.combinations(np.sort(s), percent).tolist()) for s in (one, other)]
                assert len(one) == len(other) or found[0] & found[1]
    passage = made(50)
    sets = [jaccard_join.combinations(np.sort(np.concatenate([passage, made(450)])), 90) for _ in range(60)]
    held = Counter(np.concatenate(sets).tolist())
    assert sum(n for n in held.values() if n > 1) < 0.01 * held.total()


def test_members_that_share_late_differences_only_are_not_compared(spark):
    """Differences of made-up sets from one centre; each has four of its own."""
    shared = {1: range(10, 18), 2: [1, 2, 3, *range(10, 15)], 3: [1, 2, 3, *range(20, 25)], 4: [15, 16, 17, *range(20, 25)]}
    rows = [((100, k), (100, k), (100, 0), [*v, *(1000 * k + i for i in range(4))], True) for k, v in shared.items()]
    node = "struct<size: long, mark: long>"
    differences = spark.createDataFrame(rows, f"node {node}, component {node}, centre {node}, differs array<long>, far boolean")
    assert [(r.a.mark, r.b.mark) for r in jaccard_join._agreeing(differences, 90).collect()] == [(2, 3)]


def test_near_copy_join_keeps_no_table_but_its_result(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two three four"), (3, None)], "doc_id long, text string")
    folder = work_folder(spark, "kept")
    found = jaccard_join.jaccard_components(docs, folder)
    assert names_in(spark, folder) == ["components"]
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1), (2, 2, 1), (3, 0, 3)]


def test_texts_are_picked_and_cut_by_one_python_process_per_task(spark, capsys):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four"), (None, "five six"), (3, None)], "doc_id long, text string")
    owners = spark.createDataFrame([(1,), (None,), (3,)], "doc_id long")
    found = jaccard_join._scan(docs, 1, "grams", lambda s: s, owners)
    assert {(r.doc_id, r.size, len(r.grams)) for r in found.collect()} == {(1, 3, 3), (None, 2, 2), (3, 0, 0)}
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_shuffle_files_go_once_a_table_is_stored(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffled()
    table = stored(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count(), f"{work_folder(spark, 'gone')}/t")
    for _ in range(50):  # Spark removes them in the background
        if shuffled() <= before:
            break
        time.sleep(0.2)
    assert shuffled() <= before and table.count() == 7


def test_changed_numbers_and_names_still_match(spark):
    """Questions are made up; the second is the first with other values."""
    item = [(1, "Today Anna buys 12 red apples and 7 pears for Tom after she has walked for 3 hours.")]
    docs = [(1, "Today Bob buys 40 red apples and 9 pears for Eve after she has walked for 5 days."), (2, "Nothing like it at all here."), (3, None), (None, "")]
    found = decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(item, "item_id long, text string"), work_folder(spark, "leaks")
    ).collect()
    assert [r.doc_id for r in found] == [1]


def test_each_copy_of_a_question_is_judged_by_its_own_values(spark):
    """Made-up questions; similar ones with other values stand before, and one repeats its own pattern."""
    asked = "A farmer sells {} eggs and {} hens at the market and then walks {} miles back to the old farm."
    weeks = "week 1 sales were 5 units, week 2 sales were 7 units, week 3 sales were 9 units"
    items = [(1, asked.format(12, 7, 3)), (2, weeks)]
    copy, changed = asked.format(12, 7, 3), asked.format(5, 8, 9)
    similar = asked.format(4, 4, 4)
    docs = [
        (1, f"{similar} {copy}"), (2, f"{similar} {similar} {changed} {similar}"), (3, f"See: {weeks}."),
        (4, f"{similar} {copy.replace('the old', 'the very old')}"),
    ]
    found = decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), work_folder(spark, "leaks")
    ).collect()
    assert {(r.doc_id, r.item_id): r.consistent for r in found} == {(1, 1): 1, (2, 1): 1, (3, 2): 1, (4, 1): 1}


@given(st.lists(st.integers(0, 300), min_size=1, max_size=500))
def test_huffman_round_trip(ids):
    ids = np.array(ids)
    book = Codebook(code_lengths(np.bincount(ids), max_bits=9))
    assert book.lengths.max() <= 9
    assert (book.decode(*book.encode(ids), len(ids)) == ids).all()


def test_token_files_hold_every_document_in_order(spark, documents):
    from tokenizers import Tokenizer

    docs, rows, _ = documents
    settings = token_files.tokenizer_settings()
    folder = work_folder(spark, "ids")
    found = token_files.read_token_files(*token_files.encode_documents(docs, settings, folder), f"{folder}/starts").collect()
    tokenizer = Tokenizer.from_str(settings)
    want = Counter(zlib.crc32(np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in rows)
    assert Counter(r.ids_crc32 for r in found) == want
    found.sort(key=lambda r: r.start)
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]
    assert [r.doc_id for r in found[1:]] == sorted(r.doc_id for r in found[1:])


def test_words_met_again_are_learnt_once(monkeypatch):
    """Made-up texts with ever new words around two that all of them have."""
    monkeypatch.setattr(token_files, "CACHED_WORDS", 12)
    own, learnt = token_files.Encoder(token_files.tokenizer_settings()), Counter()
    learn = own._learn
    monkeypatch.setattr(own, "_learn", lambda words: (learnt.update(words), learn(words)))
    for i in range(20):
        text = f"so river stone new{i}a new{i}b new{i}c"
        assert own([text])[0] == np.array(own.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert len(own.known) <= 12 and len(own.older) <= 12
    assert set(learnt.values()) == {1}


def test_scores_are_the_same_without_cached_entries(spark, documents, monkeypatch, capsys):
    docs, _, _ = documents
    model = katz.train(docs.where("doc_id % 3 = 0"), work_folder(spark, "katz"))
    found = []
    for cached in (katz.CACHED, 0):
        monkeypatch.setattr(katz, "CACHED", cached)
        scored = katz.score(docs.select("doc_id", "text"), *model, work_folder(spark, "katz"))
        found.append(sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in scored.collect()))
    assert found[0] == found[1]
    capsys.readouterr()
    scored.explain("formatted")
    assert "/changes" not in capsys.readouterr().out  # looked up before, a share at a time


def test_word_pair_probabilities_sum_to_one(spark, documents):
    docs, rows, _ = documents
    folder = work_folder(spark, "katz")
    seen, changes, facts = katz.train(docs, folder)
    value = {r.gram: r for r in seen.collect()}
    mass = sum(10**r.log_p for r in value.values()) + 10 ** facts["unseen"]
    assert mass == pytest.approx(1) and facts["total"] == sum(len(words(r[1])) + 1 for r in rows)
    scored = katz.score(docs.select("doc_id", "text"), seen, changes, facts, folder).collect()
    assert len(scored) == len(rows) and all(r.score < 0 and r.n_known == r.n_tokens for r in scored)


def test_pairs_seen_once_are_in_the_model(spark):
    """Made-up texts; after every word, the chances of all words add up to one."""
    texts = ["the river and the stone", "the river and the light", "a stone under the river", "green light", None]
    docs = stored(spark.createDataFrame([(t,) for t in texts], "text string"), f"{work_folder(spark, 'once')}/in")
    seen, changes, facts = katz.train(docs, work_folder(spark, "once"))
    value = {r.gram: r for r in seen.collect()}
    change = {r.gram: r.change for r in changes.collect()}
    pairs = np.concatenate([p for *_, p in katz.token_slices(pa.array([t or "" for t in texts]))])
    assert set(change) == set(pairs.view(np.int64).tolist())
    for first in value:
        both = {w: int(katz.windows(np.array([first, w]).view(np.uint64), 2).view(np.int64)[0]) for w in value}
        chances = [10 ** (value[first].log_b + value[w].log_p + change.get(both[w], 0)) for w in value]
        assert sum(chances) + 10 ** (value[first].log_b + facts["unseen"]) == pytest.approx(1)
