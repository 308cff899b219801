"""Corpus operators against plain restatements of what they compute, on small made-up texts with odd rows among them."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickline.llm import components, decontamination, languages, mixing, quality, shingle_join, substrings, token_store, toxicity, units, url_filter
from tickline.llm.sequences import viterbi
from tickline.llm.text import pieces

WORDS = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def made_up(n, length, vocabulary=400, seed=1):
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(vocabulary)}" for _ in range(length)) for _ in range(n)]


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    base = made_up(6, 80)
    near = [re.sub(r"^(\S+ ){%d}" % k, "changed ", base[0]) for k in range(1, 6)]
    odd = [None, "", "  \n\t ", "one", "One", "two words", "é", "…!!", "the same line of text here\n" * 3, base[1], base[1].upper(), base[2] + "\n" + base[3]]
    return list(enumerate(base + near + odd + [" ".join(made_up(1, 6000))]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 2 else None, [None, "a", "b"][k % 3], "clash") for k, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def linked(texts, width, percent):
    sets = {}
    for k, t in texts:
        words = re.findall(WORDS, fold(t))
        grams = [tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
        sets[k] = set(grams)
    group, links = {k: k for k in sets}, dict.fromkeys(sets, 0)
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(s), group[k], links[k]) for k, s in sets.items()}


@pytest.mark.parametrize(("width", "percent", "region"), [(4, 85, 100_000), (5, 80, 100), (3, 75, 100)])
def test_similar_documents_link_exactly(docs, texts, monkeypatch, width, percent, region):
    monkeypatch.setattr(shingle_join, "REGION_SHINGLES", region)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in shingle_join.similar_documents(docs, width=width, percent=percent).collect()}
    assert got == linked(texts, width, percent)


def test_regions_of_visitors_alone_link_nothing(monkeypatch):
    monkeypatch.setattr(shingle_join, "REGION_SHINGLES", 10)
    grams = np.arange(100, dtype=np.uint64).tobytes()
    batch = lambda region, own, *ids: pa.RecordBatch.from_pydict({"region": [region] * len(ids), "own": own, "set_id": list(ids), "copies": [1] * len(ids), "shingles": [grams] * len(ids)})
    visitors = [batch(1, [False], k) for k in range(3)]
    pair = batch(2, [True, False], 7, 8)
    links = lambda batches: [row for out in shingle_join._links(80)(iter(batches)) for row in out.to_pylist()]
    assert links(visitors) == []
    assert links([*visitors, pair]) == links([pair]) != []


def test_divided_regions_have_documents_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "REGION_SHINGLES", 10)
    members = spark.createDataFrame([(1, True, k, 1, bytearray(80)) for k in range(3)], "region long, own boolean, set_id long, copies long, shingles binary")
    parts = shingle_join._blocks(members, spark.createDataFrame([(1, 100)], "region long, weight long")).collect()
    owners = [r.region for r in parts if r.own]
    assert len(owners) == 3 and {r.region for r in parts} == set(owners) and len(parts) == 3 * len(set(owners))


def test_one_document_of_each_group_stays(docs, texts, empty):
    kept = shingle_join.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g, _ in linked(texts, 5, 80).values()})
    assert shingle_join.keep_representatives(empty).count() == 0


def test_documents_without_own_ids_stay(spark):
    base = made_up(5, 60, seed=4)
    rows = [(None, base[0]), (7, base[1]), (7, base[2]), (3, base[3]), (None, base[3] + " more"), (None, base[4]), (None, base[4]), (9, None), (8, None), (8, None)]
    kept = shingle_join.keep_representatives(spark.createDataFrame(rows, "doc_id long, text string"))
    want = [(None, base[0]), (7, base[1]), (7, base[2]), (3, base[3]), (None, base[4]), (9, None), (8, None)]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("few", [1_000_000, 0])
def test_components_of_a_long_chain(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_EDGES", few)
    chain = spark.createDataFrame([(k, k + 1) for k in range(100, 160)] + [(7, 3), (3, 7), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(chain).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), 3: 3, 7: 3}


def test_substrings_that_start_elsewhere_go(spark, docs, texts):
    more = [(100, "ab" * 300), (101, "x" * 399), (102, "x" * 401), (103, "y" + "x" * 401), (104, "é" * 230), (105, texts[2][1][:399]), (106, texts[3][1][:400] + "end")]
    every = [(k, (t or "").encode()) for k, t in texts + more]
    got = {r.doc_id: r for r in substrings.repeated_substrings(docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))).collect()}
    seen: dict[bytes, int] = {}
    for _, data in every:
        for i in range(len(data) - 399):
            seen[data[i : i + 400]] = seen.get(data[i : i + 400], 0) + 1
    for k, data in every:
        gone = bytearray(len(data))
        for i in range(len(data) - 399):
            if seen[data[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans, got[k].kept_sha256) == (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()), k


def test_later_copies_of_lines_go(docs, texts, empty):
    got = {r.doc_id: r for r in units.drop_repeated_lines(docs).collect()}
    seen = set()
    for k, text in texts:
        kept, removed = "", 0
        for line in (text or "").splitlines(keepends=True):
            words = tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(line)))
            if words and words in seen:
                removed += 1
                continue
            seen.add(words)
            kept += line
        assert (got[k].text, got[k].n_removed) == (kept, removed)
        assert b"".join((text or "").encode()[s.start : s.end] for s in got[k].kept_spans).decode() == kept
    assert units.drop_repeated_lines(empty).count() == 0


def test_substrings_of_texts_with_null_or_shared_ids_go(spark):
    passage, *others = made_up(5, 150, seed=8)
    rows = [(None, others[0][:50] + passage), (1, others[1][:70] + passage), (2, others[2]), (2, others[3][:90] + passage)]
    got = substrings.repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in got) == sorted((len(t), len(passage) if passage in t else 0) for _, t in rows)


def test_short_lines_and_lines_without_spaces_go(spark):
    rows = [(1, "Read more\n\n---\n这是一个没有空格的段落。\nนี่คือย่อหน้า"), (2, "read more!\n\n---\n这是一个没有空格的段落。\nnew\nนี่คือย่อหน้า")]
    got = {r.doc_id: (r.text, r.n_removed) for r in units.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("\n---\nnew\n", 3)}


def test_later_copies_of_passages_go_and_common_sentences_stay(spark, tmp_path):
    one, two, three, four = made_up(4, 120, vocabulary=4000, seed=12)
    passage, short = " ".join(made_up(1, 51, vocabulary=4000, seed=13)), "A sentence that many texts share."
    han = "".join(chr(0x4E00 + k * 37) for k in range(60))
    rows = [
        (1, f"{one} {passage}. And\n{two}"),
        (2, f"{short}\n{three}, {passage.upper().replace(' ', '; ')}! {four}"),  # within a line, in other case and punctuation
        (3, f"{short}\n\n{passage}.\n{short}"),
        (4, f"Only {passage.rsplit(' ', 1)[0]} end"),  # one word short of a passage
        (5, f"x {han}"), (6, f"y {han}。"), (7, None), (8, ""), (None, f"{four} null"),
        (9, f"{short}\n" * 40),
    ]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.text, r.n_removed) for r in units.unit_report(spark, str(tmp_path)).collect()}
    texts = dict(rows)
    assert got == {
        1: (texts[1], 0), 2: (f"{short}\n{three}, ", 171), 3: (f"{short}\n\n{short}", 51), 4: (texts[4], 0),
        5: (texts[5], 0), 6: ("y 。", 60), 7: ("", 0), 8: ("", 0), None: (texts[None], 0), 9: (f"{short}\n", 234),
    }


def test_passages_equal_a_plain_search(spark, docs, texts, empty):
    more = [(100 + k, " ".join(made_up(1, n, vocabulary=3, seed=5))) for k, n in enumerate((50, 51, 52, 300))] + [(110, "a b c " * 60)]
    every = [(k, t) for k, t in texts + more]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    got = {r.doc_id: r for r in units.drop_repeated_passages(both).collect()}
    seen = set()
    for k, text in every:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))
        gone = [False] * len(words)
        for i in range(len(words) - 50):
            window = tuple(words[i : i + 51])
            if window in seen:
                gone[i : i + 51] = [True] * 51
            seen.add(window)
        left = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(got[k].text))
        assert (left, got[k].n_removed) == ([w for w, g in zip(words, gone, strict=True) if not g], sum(gone)), k
        assert b"".join((text or "").encode()[s.start : s.end] for s in got[k].kept_spans).decode() == got[k].text
    assert units.drop_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("block_windows", [250_000, 20])
def test_benchmark_windows_are_found(spark, docs, texts, block_windows):
    items = [(1, " ".join(texts[0][1].split()[5:30])), (2, "TWO words"), (3, None), (4, "!!"), (5, texts[4][1]), (6, "never seen before")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_hits(docs, benchmark, block_windows=block_windows).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t))
    for k, text in texts:
        words, found = split(text), set()
        hit = [False] * len(words)
        for item, passage in items:
            needle = split(passage)
            size = min(13, len(needle))
            for i in range(len(needle) - size + 1) if size else ():
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == needle[i : i + size]:
                        hit[j : j + size] = [True] * size
                        found.add(str(item))
        assert (got[k].n_words, got[k].n_hit, got[k]["items"]) == (len(words), sum(hit), sorted(found)), k
    clean = decontamination.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, r in got.items() if not (r.n_hit and 20 * r.n_hit >= r.n_words)}
    assert decontamination.benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_stored_tokens_read_back(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    more = [(200, "<|endoftext|> It's a dog's... “x”… é́. \x1c don't"), (201, "x…. .…x 12.5%a1b2 ß×÷.")]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    path = token_store.default_tokenizer()
    token_store.write_tokens(every.repartition(3), str(tmp_path / "store"), path)
    whole, at = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in token_store.read_tokens(spark, str(tmp_path / "store")).collect()}
    for k, text in texts + more:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[k].start, got[k].n_tokens, np.frombuffer(got[k].ids, "<u4").tolist()) == (at, len(ids), ids), k
        at += len(ids)
    assert token_store.read_document(spark, str(tmp_path / "store"), 0) == np.frombuffer(got[0].ids, "<u4").tolist()
    assert token_store.read_document(spark, str(tmp_path / "store"), 10**6) is None


def test_words_keep_their_case_where_the_tokenizer_does(tmp_path, monkeypatch):
    from tokenizers import Tokenizer, models, pre_tokenizers

    exact = Tokenizer(models.WordLevel({"?": 0, "a": 1, "A": 2, "b": 3}, unk_token="?"))
    exact.pre_tokenizer = pre_tokenizers.Whitespace()
    exact.save(str(tmp_path / "exact.json"))
    monkeypatch.setattr(token_store, "CACHED_WORDS", 2)  # forget words between pieces
    encoder = token_store.WordEncoder(str(tmp_path / "exact.json"))
    for text, ids in (("a A a", [1, 2, 1]), ("b a", [3, 1]), ("A B b", [2, 0, 3])):
        piece = next(text_pieces([text]))
        assert encoder.encode(piece)[0].tolist() == ids


def text_pieces(texts):
    return pieces(iter([pa.RecordBatch.from_pydict({"text": texts})]))


def test_checksum_of_stored_tokens(docs, empty):
    row = token_store.store_and_read(docs.where("doc_id = 11")).first()
    assert (row.start, row.n_tokens, row.ids_crc32) == (0, 1, zlib.crc32(b"\2\0\0\0"))
    assert token_store.store_and_read(empty).count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    rows = [(k, " ".join(["w"] * (20 + k % 50)), None, "abcd"[k % 2 + k % 3] if k % 7 else None, "") for k in range(600)] + [(600, None, None, "tiny", ""), (601, "one", None, "tiny", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = mixing.words_taken(frame).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    size, target, taken = {}, {}, {}
    for r in got:
        source = rows[r.doc_id][3]
        size[source], target[source] = r.source_size, r.target
        taken[source] = taken.get(source, 0) + r.taken
    weights = dict(zip(sorted(size, key=lambda s: (s is None, s)), itertools.cycle((1, 2, 3))))
    want, left, free = {}, sum(size.values()), set(size)
    while True:  # share out, fix those above three times their size, share the rest again
        unit = left / sum(weights[s] for s in free)
        above = {s for s in free if unit * weights[s] > 3 * size[s]}
        if not above:
            break
        want |= {s: 3 * size[s] for s in above}
        left, free = left - sum(3 * size[s] for s in above), free - above
    want |= {s: unit * weights[s] for s in free}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert sorted(mixing.words_taken(frame.repartition(5)).collect()) == sorted(got)
    assert mixing.mix_documents(frame).columns == frame.columns
    assert mixing.words_taken(docs).count() == docs.count() and mixing.words_taken(empty).count() == 0


def test_counts_for_quality(docs, texts, empty):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for k, text in texts:
        text = text or ""
        words = re.findall(WORDS, text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)} if len(runs) < 500 else None
        lines = [line for line in text.split("\n") if re.search(WORDS, line)]
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert repeated is None or r.n_repeat_words == len(repeated)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)
    assert quality.judge_quality(empty).count() == 0


def test_line_model_tells_symbols_from_prose(spark):
    prose, junk = made_up(40, 60, seed=5), [t.replace(" ", "### ") for t in made_up(40, 60, seed=6)]
    docs = spark.createDataFrame([(k, "\n".join([t, t[::-1]])) for k, t in enumerate(prose + junk)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 40)) for k in range(0, 80, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = quality.judge_quality(docs, quality.learn_line_model(docs, labels)).collect()
    assert all(r.kept == (r.doc_id < 40) for r in got)


def test_viterbi_finds_the_best_path():
    draw = np.random.default_rng(3)
    scores, first, change = draw.normal(size=(9, 3)), np.array([0, 4, 4, 5, 9]), draw.normal(size=(3, 3))
    got = viterbi(scores, first, change)
    for a, b in itertools.pairwise(first):
        value = lambda path: sum(scores[a + k, s] for k, s in enumerate(path)) + sum(change[p, q] for p, q in itertools.pairwise(path))
        assert b == a or value(got[a:b]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=b - a))))


def test_shortcut_for_single_language_texts_changes_nothing():
    draw = np.random.default_rng(4)
    scores = draw.normal(size=(400, 3)) * 3
    scores[150:250, 1] += 4
    first = np.array([0, 100, 100, 300, 400])
    value = lambda labels, a, b: scores[np.arange(a, b), labels[a:b]].sum() - 12 * (np.diff(labels[a:b]) != 0).sum()
    fast, full = languages.label_words(scores, first, 12.0), viterbi(scores, first, -12.0 * (1 - np.eye(3)))
    assert all(value(fast, a, b) == pytest.approx(value(full, a, b)) for a, b in itertools.pairwise(first) if b > a)


def test_languages_of_mixed_text(spark, empty):
    english, german = "the house and the other thing that was there with them ", "das Haus und der andere Ding der nicht für sich über schöne "
    rows = [(k, (english if k % 2 else german) * 5, "en" if k % 2 else "de") for k in range(20)]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, english * 6 + german * 3), (2, None), (3, ""), (4, "123 …"), (5, "дом"), (6, german)]
    got = {r.doc_id: r for r in languages.identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [s.lang for s in got[1].lang_spans] == ["en", "de"] and got[1].lang_pred == "en" and 0.5 < got[1].score < 0.9
    assert [got[k].lang_pred for k in (2, 3, 4, 6)] == ["und", "und", "und", "de"] and got[5].lang_pred in ("en", "de")
    assert languages.identify(empty, model).count() == 0
    assert languages.learn_languages(empty).names == []


def test_texts_in_several_languages_or_without_a_model_stay(spark):
    parts = {"en": "the house and the other thing that was there with them ", "de": "das Haus und der andere Ding der nicht für sich über schöne ", "fr": "les maisons et une autre chose qui est dans cette belle ville "}
    known = spark.createDataFrame([(k, parts[lang] * 5, lang) for k, lang in enumerate([*parts] * 8)], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "".join(p * 5 for p in parts.values())), (2, "12 …"), (3, None), (4, "дом")], "doc_id long, text string")
    model = languages.learn_languages(known)
    assert languages.identify(docs.where("doc_id = 1"), model).first().score < 0.5
    for judge in (model, languages.learn_languages(known.withColumn("lang", F.lit(None).cast("string")))):
        kept = languages.keep_identified(docs, judge)
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_held_out_languages_and_toxicity(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    told = languages.language_report(spark, root).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert told.where("lang = lang_pred").count() >= 0.98 * told.count()
    judged = toxicity.toxicity_report(spark, root).where("held_out").join(labels, "doc_id")
    assert judged.where("toxic = 0 and predicted = 1").count() <= 0.02 * judged.where("toxic = 0").count()
    assert judged.where("toxic = 1 and predicted = 1").count() >= 0.7 * judged.where("toxic = 1").count()


def test_pairs_of_terms_count(spark, docs, empty):
    """Two words that are harmless alone and toxic together (invented for the test)."""
    filler = made_up(400, 12, 60, seed=9)
    kinds = [("", 0), ("grumpf", 0), ("zorblings", 0), ("grumpf zorblings", 1)]
    rows = [(k, f"{t} {kinds[k % 4][0]}", kinds[k % 4][1]) for k, t in enumerate(filler)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(frame, frame.where("doc_id < 300"))
    got = toxicity.score_toxicity(frame, model).where("doc_id >= 300").collect()
    assert sum(r.predicted == (r.doc_id % 4 == 3) for r in got) >= 95
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()
    assert toxicity.score_toxicity(empty, toxicity.learn_toxicity(empty, frame.limit(0))).count() == 0


def test_terms_that_only_tell_together():
    """Either of two invented words is toxic, both or none are not: no sum of weights can tell."""
    draw = np.random.default_rng(1)
    first, second = draw.random((2, 900)) < 0.5
    texts = [" ".join(["grumpf"] * a + ["zorbling"] * b + [f"w{k}" for k in draw.integers(0, 300, 12)]) for a, b in zip(first.tolist(), second.tolist())]
    piece = next(text_pieces(texts))
    terms, rows = toxicity.terms_of(piece)
    edges = np.searchsorted(rows, np.arange(len(texts) + 1))
    each, toxic = [terms[a:b] for a, b in zip(edges[:-1], edges[1:])], first ^ second
    model = toxicity.fit_toxicity(each[:600], toxic[:600])
    right = lambda m: ((m.score(terms, rows, len(texts)) > 0.5) == toxic)[600:].mean()
    assert right(model) > 0.95
    assert right(toxicity.fit_toxicity(each[:600], toxic[:600], most_paired=0)) < 0.65


def test_urls_get_verdicts(spark):
    urls = ["http://Example.com/en/1?x", "https://www.example.com/en/2", "http://a.net/es/3", "http://a.net/it/3", None, "no url", "http://com", "http://x.org/es/7#t", "x://b.net/fr/"]
    rows = [(k, u, "clash") for k, u in enumerate(urls)] + [(9, urls[0], "clash")]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()}
    assert len(got) == len(rows)
    assert [got[k].rule for k in range(10)] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None, None, "net/fr/", "example.com/en/"]
    assert [got[k].verdict for k in (0, 1, 2, 8, 9)] == ["block", "allow", "block", "block", "block"]
    assert (got[0].host, got[0].path, got[4].host, got[5].path, got[6].host, got[6].path) == ("example.com", "/en/1", "", "", "com", "")
    assert got[7].verdict == "block" and {r.verdict for r in got.values()} == {"allow", "block"}


def test_urls_without_a_rule_follow_their_host(spark):
    rules = {"b.org/bad/": "block", "c.org/good/": "allow", "d.org/p/q/": "block", "d.org/r/q/": "allow"}
    paths = [*rules, "b.org/new/", "c.org/new/", "d.org/p/new/", "d.org/r/new/"]
    urls = [f"http://{p}{k}" for p in paths for k in range(30)]
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).where("rule is null")
    verdicts = {(r.host, r.template): r.verdict for r in got.collect()}
    assert verdicts == {("b.org", "/new/*"): "block", ("c.org", "/new/*"): "allow", ("d.org", "/p/new/*"): "block", ("d.org", "/r/new/*"): "allow"}


def test_slugs_without_digits_share_a_template(spark):
    slug = lambda k: "".join(chr(97 + int(c)) for c in f"{k:04d}")
    large = [f"http://large.org/{part}/{slug(k)}" for k in range(40) for part in ("news", "shop")] + [f"http://large.org/{slug(k)}" for k in range(15)]
    small = [f"http://small{h}.org/{part}/{slug(9 * h + k)}" for h in range(30) for k, part in enumerate(("blog", "wiki"))]
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in large + small], "url string")).collect()
    assert len(got) == len(large + small)
    assert {r.template for r in got if r.host == "large.org"} == {"/news/*", "/shop/*", "/*"}
    assert {r.template for r in got if r.host != "large.org"} == {"/blog/*", "/wiki/*"}
    assert url_filter.judge_urls(spark.createDataFrame([], "url string")).count() == 0
