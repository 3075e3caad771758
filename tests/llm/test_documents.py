"""The document operators against plain Python versions over small, odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tickerlake.llm import batches, decontaminate, dedup, jaccard, katz, packing, quality, token_files, words
from tickerlake.llm.jobs import EXACT_DUPLICATES_SQL

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_id(frame) -> dict[int, dict]:
    rows = [r.asDict() for r in frame.collect()]
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_words_do_not_depend_on_the_block(texts):
    array = pa.array(texts)
    whole = [b.hashes[a:c].tolist() for b in words.words(array, words.SPACED) for a, c in zip(b.bounds, b.bounds[1:])]
    alone = [next(words.words(array.slice(i, 1), words.SPACED)).hashes.tolist() for i in range(len(texts))]
    assert whole == alone
    assert [len(w) for w in whole] == [len(spaced(t)) for t in texts]
    assert len({h for w in whole for h in w}) == len({w for t in texts for w in spaced(t)})


def test_exact_duplicates(documents, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i * 3)
    found = by_id(dedup.exact_duplicates(documents))
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert found[i] == {"doc_id": i, "keep_id": max(ids), "group_size": len(ids), "kept": i == max(ids), "text_sha256": digest}
    kept = dedup.drop_exact_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(groups)


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    rows = [(None, "own"), (None, "own"), (None, "a"), (5, "a"), (5, "a"), (3, "a"), (5, "b"), (2**60 + 1, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(map(tuple, dedup.drop_exact_duplicates(docs).collect()))
    assert kept == Counter([(None, "own"), (5, "a"), (5, "b"), (2**60 + 1, None)])


def test_texts_that_share_a_digest_stay_apart(spark):
    rows = spark.createDataFrame([(1, "d", "a"), (2, "d", "b"), (3, "d", "a")], "doc_id long, digest string, text string")
    assert {tuple(r) for r in dedup.combine_copies(rows).collect()} == {("d", "a", 3, 2), ("d", "b", 2, 1)}


def test_duplicates_match_the_sql(spark, medium_tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{medium_tables}/documents.parquet'")
    wanted = {tuple(r) for r in con.execute(EXACT_DUPLICATES_SQL).fetchall()}
    assert wanted == {tuple(r) for r in dedup.exact_duplicates(spark.read.parquet(f"{medium_tables}/documents.parquet")).collect()}


def test_corpus_drops_texts_with_two_changed_words(spark):
    one = [f"w{i}" for i in range(100)]
    other = ["new" if i in (30, 60) else w for i, w in enumerate(one)]
    docs = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(other)), (3, "else")], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.distinct_groups(spark, docs, "").collect()} == {1, 3}


@pytest.mark.parametrize("percent", [90, 60])
def test_similar_documents(documents, texts, percent):
    sets = []
    for t in texts:
        w = spaced(t)
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    links = Counter()
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                links.update((i, j))
                x, y = sorted((find(i), find(j)))
                root[y] = x
    found = by_id(jaccard.similar_documents(documents, 3, percent))
    assert {i: (f["n_shingles"], f["component_id"], f["n_links"]) for i, f in found.items()} == {
        i * 3: (len(s), find(i) * 3, links[i]) for i, s in enumerate(sets)
    }
    assert len({find(i) for i in range(len(texts))}) < len(texts) - 20


def test_links_of_a_large_group_are_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 30)
    pick = np.random.default_rng(2)
    texts = [[f"w{i}" for i in range(120)] for _ in range(150)]
    for i, t in enumerate(texts):
        for at in pick.integers(0, 120, i % 3):
            t[at] = f"new{pick.integers(0, 3)}"
    sets = [{tuple(t[i : i + 3]) for i in range(118)} for t in texts]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = by_id(jaccard.similar_documents(docs))
    for i, a in enumerate(sets):
        assert found[i]["n_links"] == sum(10 * len(a & b) >= 9 * len(a | b) for b in sets) - 1


def test_links_are_counted_once_when_a_block_stays_empty(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 1)
    base = [f"w{i}" for i in range(200)]
    docs = spark.createDataFrame([(i, " ".join([*base, f"end{i}"])) for i in range(12)], "doc_id long, text string")
    assert {r["n_links"] for r in jaccard.similar_documents(docs).collect()} == {11}


def test_similar_rows_without_an_id_of_their_own(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (7, text + " more"), (7, text + " more"), (7, "else"), (None, "own"), (2**60 + 1, "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(tuple(r) for r in jaccard.similar_documents(docs).collect())
    assert found == {(None, 48, 7, 2): 1, (7, 49, 7, 2): 2, (7, 1, 7, 0): 1, (None, 1, None, 0): 1, (2**60 + 1, 1, 2**60 + 1, 0): 1}
    assert Counter(map(tuple, jaccard.drop_similar(docs).collect())) == Counter([rows[1], *rows[3:]])


def runs(places):
    """Numbers in order, in runs without gaps."""
    found = []
    for i in sorted(places):
        found = [*found[:-1], [*found[-1], i]] if found and found[-1][-1] == i - 1 else [*found, [i]]
    return found


def test_contamination(spark, documents, texts):
    long = next(t for t in texts if t and 100 < len(t.split()) < 200)
    items = [(1, " ".join(long.split()[5:40])), (20, "ONE, two"), (3, None), (4, "!?"), (5, " ".join(texts[-1].split()[100:160])), (5, "w1"), (6, "never seen")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(str(item))
    left = by_id(decontaminate.cut_passages(documents, bench))
    for piece in (20_000, 2):
        hits = decontaminate.benchmark_hits(bench, 13, piece)
        found = by_id(documents.select("doc_id", hits.alias("h")).select("doc_id", "h.*"))
        for n, text in enumerate(texts):
            w, hit, named = split(text), set(), set()
            for size in {len(k) for k in windows}:
                for i in range(len(w) - size + 1):
                    if (owners := windows.get(tuple(w[i : i + size]))):
                        hit |= set(range(i, i + size))
                        named |= owners
            spans = found[n * 3].pop("spans")
            assert found[n * 3] == {"doc_id": n * 3, "n_words": len(w), "n_hit": len(hit), "items": sorted(named)}
            assert [split(text[s.start : s.end]) for s in spans] == [[w[i] for i in run] for run in runs(hit)]
            cut = "".join(c for i, c in enumerate(text or "") if not any(s.start <= i < s.end for s in spans))
            assert left[n * 3]["text"] == (cut if text is not None else None)
    marked = by_id(decontaminate.contamination(documents, bench))
    clean = {r["doc_id"] for r in decontaminate.drop_contaminated(documents, bench).collect()}
    assert clean == {i for i, f in marked.items() if not f["contaminated"]}
    assert not any(f["n_hit"] for f in by_id(decontaminate.contamination(documents, bench.limit(0))).values())


def test_index_finds_every_occurrence():
    random = np.random.default_rng(3)
    symbols = random.integers(1, 5, 3000)
    symbols[random.integers(0, 3000, 40)] = 0
    symbols[-1] = 0
    index = decontaminate.FMIndex(symbols)
    for phrase in ([1], [2, 3], [4, 4, 1, 2], [1, 1, 1, 1, 1, 1], [7]):
        low, high = index.search(np.array([[-1] * (6 - len(phrase)) + phrase]))
        at = sorted(index.locate(np.arange(low[0], high[0])).tolist())
        assert at == [i for i in range(3000) if symbols[i : i + len(phrase)].tolist() == phrase]


def test_rows_of_token_batches_stay_small(spark, documents, scratch, monkeypatch):
    monkeypatch.setattr(batches, "BATCH_TOKENS", 5000)
    rows = batches.token_batches(documents.select("doc_id", "text", F.lit(False).alias("flag")), f"file:{scratch}/tokens").collect()
    assert sum(r["n_tokens"] for r in rows) > 5000
    assert max(len(v) for r in rows for v in r if isinstance(v, (bytes, bytearray, str))) < 500


def test_distinct_hashes_that_differ_in_the_lowest_bits():
    hashes = np.array([7, 5, 7, 6, 2**63 + 1, 2**63, 5], np.uint64)
    for given in (hashes, hashes[:0]):
        found = np.unique(given, return_index=True, return_inverse=True)
        assert all((a == b).all() for a, b in zip(words.distinct(given), found))


@pytest.mark.parametrize(("order", "batch_tokens"), [(2, 3_000_000), (3, 5000), (4, 3_000_000)])
def test_likelihood(spark, documents, texts, monkeypatch, order, batch_tokens):
    monkeypatch.setattr(batches, "BATCH_TOKENS", batch_tokens)
    out = {i * 3: zlib.crc32(str(i * 3).encode()) % 7 == 2 for i in range(len(texts))}
    runs = {i * 3: [*spaced(t), None] for i, t in enumerate(texts)}
    # A text follows one end, and runs do not reach beyond it.
    history = lambda run, i, n: tuple([None, *run][max(0, i + 2 - n) : i + 1]) if n > 1 else ()
    counts = [Counter() for _ in range(order + 1)]
    for r in (r for i, r in runs.items() if not out[i]):
        for i, w in enumerate(r):
            for n in range(1, min(order, i + 2) + 1):
                counts[n][*history(r, i, n), w] += 1
    total, known = sum(counts[1].values()), len(counts[1])
    after = defaultdict(dict)
    for n in range(1, order + 1):
        for run, c in counts[n].items():
            after[run[:-1]][run[-1]] = c
    rho = [0.0]
    for n in range(1, order + 1):
        once = (sum(c == 1 for c in counts[n].values()) + 0.5) / (len(counts[n]) + 1)
        rho.append(once / (1 - once))
    less = lambda c, n: c - min(c, 5) * rho[n] / (min(c, 5) + 1 + rho[n])

    @cache
    def free(h):
        """What discounting frees after some words, and the share of it for each unit of probability after fewer."""
        n = len(h) + 1
        rest = 1 - sum(less(c, n) for c in after[h].values()) / sum(after[h].values())
        return rest / (1 - sum(probability(h[1:], w) for w in after[h])) if h else rest

    @cache
    def probability(h, w):
        if h not in after:
            return probability(h[1:], w)
        if w in after[h]:
            return less(after[h][w], len(h) + 1) / sum(after[h].values())
        return free(h) * (probability(h[1:], w) if h else 1)

    for h in [(), (None,), ("the",), ("w1",), ("nowhere",), *[r[:-1] for r in list(counts[order])[:5]]]:
        assert math.isclose(sum(probability(h, w) for w in [*(w for w, in counts[1]), "unknown"]), 1, rel_tol=1e-9)
    found = by_id(katz.score_texts(documents, order))
    assert len(found) == len(runs)
    for i, run in runs.items():
        f = found[i]
        assert (f["held_out"], f["n_tokens"], f["train_tokens"]) == (out[i], len(run), total)
        assert f["n_known"] == sum((w,) in counts[1] for w in run)
        assert math.isclose(f["base_score"], sum(math.log10((counts[1][w,] + 1) / (total + known + 1)) for w in run), rel_tol=1e-9)
        score = sum(math.log10(probability(history(run, j, min(order, j + 2)), w)) for j, w in enumerate(run))
        assert math.isclose(f["score"], score, rel_tol=1e-6)


def test_discounts_follow_good_and_turing_at_every_size():
    # Keys seen once, twice, ... under a Yule-Simon law, where the estimate is known.
    rho, n = 1.5, [1.5 / 2.5 * 1e9]
    for r in range(1, 6):
        n.append(n[-1] * r / (r + 1 + rho))
    discount = katz.Discount([*n, 1e9, 3e9])
    for r in range(1, 6):
        assert math.isclose(discount(np.array(r)), (r + 1) * n[r] / n[r - 1], rel_tol=1e-6)
    for tally in ([0.0] * 8, [1.0, 0, 0, 0, 0, 0, 1.0, 1.0], [0, 5.0, 0, 0, 0, 0, 5.0, 10.0], [0, 0, 0, 0, 0, 0, 9.0, 900.0]):
        left = katz.Discount(tally)(np.arange(1, 20))
        assert (left > 0).all() and (left < np.arange(1, 20)).all() and (np.diff(left) > 0).all()


def test_rows_without_an_id_keep_their_place_in_counts_and_files(spark):
    rows = [(None, "one two"), (2**60 + 1, "one"), (None, "one two"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert Counter((r["doc_id"], r["n_tokens"]) for r in katz.score_texts(docs).collect()) == {(None, 3): 2, (2**60 + 1, 2): 1, (7, 1): 1}
    found = token_files.store_token_ids(docs, TOKENIZER, 2).collect()
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in found) == Counter((i, _crc(_ids(t, 2))) for i, t in rows)


def _ids(text, end):
    return [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, end]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files(documents, texts):
    found, start = by_id(token_files.store_token_ids(documents, TOKENIZER, 2)), 0
    for i, text in enumerate(texts):
        ids = _ids(text, 2)
        assert found[i * 3] == {"doc_id": i * 3, "start": start, "n_tokens": len(ids), "ids_crc32": _crc(ids)}
        start += len(ids)


def test_token_file_reads_any_range(tmp_path):
    ids = np.random.default_rng(0).choice([1, 255, 256, 70_000, 2**32 - 1], 5000)
    with pa.OSFile(str(tmp_path / "f"), "wb") as out:
        token_files.write_ids(out, np.array([7]), np.array([0, 5000]), ids)
    with pa.OSFile(str(tmp_path / "f")) as source:
        tokens = token_files.TokenFile(source)
        for a, b in [(0, 5000), (0, 0), (511, 513), (1024, 1025), (4990, 5000), (777, 3000)]:
            assert tokens.read(a, b).tolist() == ids[a:b].tolist()
        assert tokens[4321] == ids[4321]


def test_packing(documents, texts):
    rows = [r.asDict() for r in packing.pack_documents(documents, TOKENIZER, 256, 0, together=100).collect()]
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r), bins[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = _ids(text, 0)
        mine = sorted(pieces[i * 3], key=lambda r: r["piece"])
        assert [r["piece"] for r in mine] == list(range(-(-len(ids) // 256)))
        assert all(r["length"] == 256 for r in mine[1:]) and sum(r["length"] for r in mine) == len(ids)
        at = 0
        for r in mine:
            assert r["start"] == at and r["ids_crc32"] == _crc(ids[at : at + r["length"]])
            at += r["length"]
    for rows_in in bins.values():
        at = 0
        for r in sorted(rows_in, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256
    assert len(bins) <= 1.05 * sum(r["length"] for r in rows) / 256 + 3


def test_packing_takes_rows_without_an_id_of_their_own(spark):
    rows = [(None, "one"), (None, "two words"), (2**60 + 1, "three"), (4, "same"), (4, "same")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = packing.pack_documents(docs, TOKENIZER, 256).collect()
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in found) == Counter((i, _crc(_ids(t, 0))) for i, t in rows)
    assert len({(r["sequence_id"], r["offset"]) for r in found}) == len(rows)


def test_packing_keeps_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    for capacity in ([100, 3, 1e4], [100, 100, 4000.0]):
        numbers = packing.best_fit(lengths, np.array(capacity), np.array([1.0, 0.5, 0.5]))
        for n in set(numbers.tolist()):
            inside = lengths[numbers == n]
            assert inside.sum() <= 100 and (len(inside) == 1 or len(inside) <= capacity[1] and (inside**2).sum() <= capacity[2])


def test_quality_finds_planted_junk(spark):
    pick = np.random.default_rng(5)
    good = [" ".join(pick.choice(["alpha", "beta", "gamma", "delta", "of"], 40)) for _ in range(300)]
    # Made-up junk: symbols glued to the words of every second text.
    texts = [t.replace(" ", "### ") if i % 2 else t for i, t in enumerate(good)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(300, None)], "doc_id long, quality int")
    found = by_id(quality.score_quality(docs, labels))
    assert len(found) == 302 and all(0 <= f["score"] <= 1 for f in found.values())
    assert np.mean([found[i]["predicted"] == 1 - i % 2 for i in range(300) if found[i]["held_out"]]) > 0.95
    assert found[300]["score"] == found[301]["score"]
    assert quality.score_quality(docs, labels.limit(0)).count() == 302


def test_empty_tables(documents):
    none = documents.limit(0)
    for frame in (
        dedup.exact_duplicates(none), jaccard.similar_documents(none), katz.score_texts(none),
        token_files.store_token_ids(none, TOKENIZER), packing.pack_documents(none, TOKENIZER),
    ):
        assert frame.count() == 0
