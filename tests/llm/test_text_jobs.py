"""Text operators against plain Python on small rows.

All texts, ids and addresses here are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from marketframe.llm import mixing, substring_dedup
from marketframe.llm.encoding import load_tokenizer, tokenizer_path
from marketframe.llm.language import UNKNOWN, fit, identify, identify_documents_job
from marketframe.llm.mixing import mix_report, mix_sources
from marketframe.llm.packing import fractional_cover, pack_documents, plan_sequences
from marketframe.llm.quality import BASE, Policy, ablations, keep_good, quality_report, verdicts, write_ledger
from marketframe.llm.simhash import drop_near_duplicates, near_duplicates
from marketframe.llm.substring_dedup import remove_repeats, repeat_report
from marketframe.llm.suffix_array import suffix_array
from marketframe.llm.token_counts import count_huge, token_counts
from marketframe.llm.token_files import document_index, pack, read_ids, write_token_files
from marketframe.llm.encoding import text_encoder
from marketframe.sources.storage import fresh_path

SCHEMA = "doc_id long, text string, source string, lang string, rank int, count long"
WORDS = "alpha beta gamma delta river stone cloud light under over walks sings".split()


@pytest.fixture(scope="module")
def rows():
    """Prose, copies, near copies, blanks, nulls, one long text, repeated rows, clashing columns."""
    draw = random.Random(11)
    prose = lambda n: " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))
    texts = [prose(draw.randrange(1, 300)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[5] + " end", texts[6] + "\n" + texts[7], prose(4000)]
    texts += [None, "", "  \n\t ", "a  b   c\n\n\nd <|endoftext|> e", "é漢字 " * 300, "x" * 900, "same line\n" * 30]
    found = [(i, text, f"s{i % 3}" if i % 7 else None, "en", i % 5, 7) for i, text in enumerate(texts)]
    return [*found, found[4], found[4], (None, prose(50), "s1", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ordered(found):
    return sorted(found, key=repr)


def fingerprint(text):
    words = [x for x in re.split("[\x20\x09-\x0d]+", (text or "").lower()) if x]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, rows):
    marks = [fingerprint(row[1]) for row in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(marks):
        for j, b in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= 4:
                old, new = group[i], group[j]
                group = [new if x == old else x for x in group]
    lowest = {g: min((row[0] for row, x in zip(rows, group) if x == g and row[0] is not None), default=None) for g in group}
    want = [(row[0], f"{mark:016x}", lowest[g]) for row, mark, g in zip(rows, marks, group)]
    assert ordered(map(tuple, near_duplicates(docs).collect())) == ordered(want)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert ordered(x.doc_id for x in kept.collect()) == ordered({x for x in lowest.values()} | {None})


def test_quality_measures_match_plain_python(docs, rows):
    def measure(text):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        again = {j for i, x in enumerate(windows) if times[x] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)

    found = quality_report(docs)
    got = [(x.doc_id, x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) for x in found.collect()]
    assert ordered(got) == ordered((row[0], *measure(row[1])) for row in rows)
    few = {row: n < 10 or 100 * again > 20 * n for row, (n, _, _, _, again) in ((repr(row), measure(row[1])) for row in rows)}
    assert found.where("base_failed").count() == sum(few[repr(row)] for row in rows)
    assert found.where("base_failed and kept").isEmpty() and not found.where("kept").isEmpty()
    assert keep_good(docs).count() == found.where("kept").count()
    ledger = write_ledger(docs)
    strict = Policy("symbols only", 2, ("many_symbols",))
    symbols = lambda text: measure(text)[2] * 10 > measure(text)[0]
    judged = verdicts(ledger, strict)
    assert judged.where("not kept").count() == sum(few[repr(row)] or symbols(row[1]) for row in rows)
    assert {x.policy for x in judged.select("policy").collect()} == {"symbols only 2"}
    counts = {x.rule: x.n_failed for x in ablations(found.withColumnRenamed("failed_rules", "failed"), BASE).collect()}
    assert counts["few_words"] == found.where("n_words < 10").count()


def test_repeated_passages_match_brute_force(docs, rows, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MOST_CONTEXTS", 2)  # forces splits
    texts, size = [(row[1] or "").encode() for row in rows], 400
    times = Counter(text[i : i + size] for text in texts for i in range(len(text) - size + 1))
    want, left = [], []
    for row, text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if times[text[i : i + size]] > 1:
                gone[i : i + size] = True
        runs = int(np.diff(gone.astype(int), prepend=0).clip(0).sum())
        kept = bytes(x for x, out in zip(text, gone) if not out)
        want.append((row[0], len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
        left.append(kept.decode("utf-8", "ignore").encode())
    assert ordered(map(tuple, repeat_report(docs).collect())) == ordered(want)
    cleaned = remove_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(rows)
    assert ordered((x.doc_id, (x.text or "").encode()) for x in cleaned.collect()) == ordered((row[0], kept) for row, kept in zip(rows, left))


def test_a_shared_passage_of_51_words_is_cut_out(spark):
    draw = random.Random(5)
    prose = lambda n: " ".join(draw.choice(WORDS) + str(draw.randrange(99)) for _ in range(n))
    passage, around = prose(51), [prose(30) for _ in range(4)]
    texts = [f"{around[0]} {passage} {around[1]}", f"{around[2]} {passage} {around[3]}", prose(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {x.doc_id: x.text for x in remove_repeats(docs, corpus_pipeline.PASSAGE_BYTES).collect()}
    assert kept == {0: around[0] + around[1], 1: around[2] + around[3], 2: texts[2]}


def test_suffix_array_matches_sorting():
    draw = random.Random(2)
    for _ in range(500):
        symbols = [draw.randrange(3) for _ in range(draw.randrange(25))]
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (5 + i % 11), f"s{i % 4}" if i % 4 else None) for i in range(4000)] + [(-1, None, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_report(docs).join(docs.select("doc_id", "source"), "doc_id")
    sources = found.groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    total = found.agg({"size": "sum"}).first()[0]
    assert sum(x["max(target)"] for x in sources) == pytest.approx(total)
    assert all(x["sum(taken)"] == pytest.approx(x["max(target)"], rel=0.01) for x in sources)
    assert found.where("taken > 3 * size").isEmpty()
    assert ordered(mix_report(docs).collect()) == ordered(mix_report(docs).collect())
    assert mix_sources(docs).columns == docs.columns


def expected_targets(sizes, weights=(1, 2, 3)):
    """Targets by source, shared again and again until none exceeds three times its source."""
    order = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: weights[i % len(weights)] for i, x in enumerate(order)}
    found, left, open_sources = {}, float(sum(sizes.values())), set(order)
    while open_sources:
        share = left / sum(weight[x] for x in open_sources)
        over = {x for x in open_sources if share * weight[x] > 3 * sizes[x]}
        for x in over or set(open_sources):
            found[x] = 3.0 * sizes[x] if over else share * weight[x]
            left -= found[x]
            open_sources.remove(x)
    return found


@pytest.mark.parametrize("most_sources", [100_000, 1])
def test_targets_stop_at_three_times_a_source(spark, monkeypatch, most_sources):
    monkeypatch.setattr(mixing, "MOST_SOURCES", most_sources)
    counts = {"a": 3000, "b": 40, "c": 9, "d": 700, None: 25, "é": 1}
    rows = [(f"{source}{i}", "w " * (1 + i % 5), source) for source, n in counts.items() for i in range(n)] + [("none", "", "empty")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    found = {x.source: x for x in mix_report(spark.createDataFrame(rows, "doc_id string, text string, source string")).join(
        spark.createDataFrame(rows, "doc_id string, text string, source string").select("doc_id", "source"), "doc_id"
    ).groupBy("source").agg({"target": "max", "source_size": "max", "taken": "sum"}).collect()}
    want = expected_targets(sizes)
    assert {x: row["max(target)"] for x, row in found.items()} == {x: pytest.approx(target) for x, target in want.items()}
    assert {x: row["max(source_size)"] for x, row in found.items()} == dict(sizes)
    assert all(abs(row["sum(taken)"] - want[x]) <= max(5, 0.01 * want[x]) for x, row in found.items())


def test_tokens_match_the_library(spark, docs, rows):
    path = tokenizer_path("byte_bpe_50k.json")
    ids = [load_tokenizer(path).encode(row[1] or "", add_special_tokens=False).ids for row in rows]
    counted = [(x.doc_id, x.n_bytes, x.n_tokens) for x in token_counts(docs, path, chunk=500).collect()]
    assert ordered(counted) == ordered((row[0], len((row[1] or "").encode()), len(own)) for row, own in zip(rows, ids))
    index = sorted(document_index(write_token_files(docs, fresh_path(spark, "tokens"), path)).collect(), key=lambda x: x.start)
    want = [(row[0], len(own) + 1, zlib.crc32(np.array([*own, 2], "<u4").tobytes())) for row, own in zip(rows, ids)]
    assert ordered((x.doc_id, x.n_tokens, x.ids_crc32) for x in index) == ordered(want)
    assert [x.start for x in index] == [sum(y.n_tokens for y in index[:i]) for i in range(len(index))]
    named = [x.doc_id for x in index if x.doc_id is not None]
    assert named == sorted(named)


def test_spliced_counts_match_whole_texts():
    encoder, draw = text_encoder(tokenizer_path("byte_bpe_50k.json")), random.Random(4)
    for _ in range(60):
        text = "".join(draw.choice(["a", "word", " ", "  ", "\n", " the", ".", "'s", "漢"]) for _ in range(200))
        assert count_huge(encoder, text, 20, 4) == len(encoder.tokenizer.encode(text, add_special_tokens=False))


def test_packed_blocks_round_trip():
    draw = np.random.default_rng(5)
    for top in (1, 2, 300, 50_000, 2**32):
        ids = draw.integers(0, top, 333).astype(np.uint32)
        ids[7] = 2**32 - 1
        blocks, starts = pack(ids, 64)
        assert (read_ids(blocks, starts, 50, 200, 64) == ids[50:250]).all()


def test_packing_keeps_every_id_in_full_sequences(docs, rows):
    path = tokenizer_path("word_bpe_49k.json")
    found = pack_documents(docs, path, 512).collect()
    want = []
    for row in rows:
        ids = [*load_tokenizer(path).encode(row[1] or "", add_special_tokens=False).ids, 0]
        want += [(row[0], i // 512, i, len(ids[i : i + 512]), zlib.crc32(np.array(ids[i : i + 512], "<u4").tobytes())) for i in range(0, len(ids), 512)]
    assert ordered(tuple(x)[:5] for x in found) == ordered(want)
    used = Counter()
    for x in sorted(found, key=lambda x: (x.sequence_id, x.offset)):
        assert x.offset == used[x.sequence_id]
        used[x.sequence_id] += x.length
    assert max(used.values()) <= 512 and len(used) <= -(-sum(used.values()) // 512) + 1


@pytest.mark.parametrize("n", [3, 9, 1000, 12_345])
def test_two_lengths_that_fill_a_sequence_share_it(n):
    assert plan_sequences({1536: n, 512: n}, 2048) == [({1536: 1, 512: 1}, n)]


def check_cover(counts, capacity, fewest):
    cover, covered = fractional_cover(counts, capacity), Counter()
    for configuration, amount in cover.items():
        assert sum(length * times for length, times in configuration) <= capacity
        for length, times in configuration:
            covered[length] += amount * times
    assert all(covered[length] >= count * (1 - 1e-6) for length, count in counts.items())
    assert sum(cover.values()) <= fewest * 1.0011


def test_cover_finds_threes_that_fill_a_sequence():
    draw, counts = random.Random(3), Counter()
    for _ in range(40):
        a, b = draw.randrange(60, 100), draw.randrange(60, 100)
        counts.update({n: 10 * k for n, k in Counter([a, b, 256 - a - b]).items()})
    check_cover(counts, 256, 400)


def test_cover_holds_every_length_of_a_broad_histogram():
    check_cover({n: 50 for n in range(513, 1025)}, 1024, 512 * 50)


def test_language_by_words_and_ngrams(spark):
    english, german = "the cat and the dog walked home", "der hund und die katze gingen heim"
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de") for i in range(40)]
    model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the dogs"), (2, "der hunde katzen"), (3, None), (4, "12 !")], "doc_id long, text string")
    got = {x.doc_id: x.lang_pred for x in identify(asked, model).collect()}
    assert got == {1: "en", 2: "de", 3: UNKNOWN, 4: UNKNOWN}


def test_a_rare_language_keeps_its_words(spark):
    common = [(i, " ".join(f"word{chr(97 + i % 26)}{chr(97 + j)}" for j in range(26)), "en") for i in range(300)]
    labelled = spark.createDataFrame([*common, (900, "katze hund", "de")], "doc_id long, text string, lang string")
    model = fit(labelled, most_items=20)
    assert model.predict("hund")[0] == model.predict("katze")[0] == "de"


def test_languages_of_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and text is not null").select("doc_id", "lang")
    found = identify_documents_job(spark, sf001).where("held_out and lang_pred <> 'und'").join(known, "doc_id").collect()
    assert len(found) > 100 and all(0 <= x.score <= 1 for x in found)
    assert all(x.held_out == (zlib.crc32(str(x.doc_id).encode()) % 4 == 2) for x in found)
    assert sum(x.lang_pred == x.lang for x in found) >= 0.95 * len(found)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    jobs = (near_duplicates, quality_report, repeat_report, mix_report, drop_near_duplicates, keep_good, remove_repeats, mix_sources)
    assert all(job(none).isEmpty() for job in jobs)
    assert pack_documents(none, tokenizer_path("word_bpe_49k.json")).isEmpty()
    assert token_counts(none, tokenizer_path("byte_bpe_50k.json")).isEmpty()
