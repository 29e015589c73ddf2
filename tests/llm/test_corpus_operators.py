"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from enrolflow.llm import bag_minhash, fingerprints, line_dedup, near_dedup, packing, prefix_hashes, quality, repeated_bytes, source_mix, top_k, toxicity, url_filters
from enrolflow.llm.common import labelled_sample
from enrolflow.llm.components import components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeimnorst") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Odd rows (nulls, blanks, repeats, one long text), copies and near copies."""
    rng = random.Random(3)
    base = [" ".join(words(rng, rng.randint(30, 120))) for _ in range(30)]
    near = [" ".join(w if i % 40 else "edited" for i, w in enumerate(t.split(" "), 1)) for t in base[:8]]
    texts = [*base, *near, base[0], base[1] + "\n" + base[2], None, "", " \n", "one", "é😀 two", " ".join(words(rng, 6000)), "aaaa" * 80]
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, base[4], None, None, 1)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCS).repartition(3)


def test_longest_url_rule_wins(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/x", "allow"), ("a.b", "", "block"), ("a.b", "", "allow"), (None, "/", "block")]
    urls = ["http://WWW.Example.org/es/1?q", "https://example.org/es/xy", "http://notexample.org/es/1", "http://example.org", "x://a.b#f", "x://c.a.b/z", "a.b/z", None, "x:///p", "x://a..b/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls + urls[:2])], "page_id int, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r["page_id"]: tuple(r)[-4:] for r in url_filters.judge_urls(pages, table).select("page_id", "host", "path", "rule", "verdict").collect()}

    def expected(url):
        host, path = "", ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
            host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fit = [(len(h + p), len(h), v, h + p) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fit, default=None)
        return host, path, best and best[3], best[2] if best else "allow"

    assert got == {i: expected(u) for i, u in enumerate(urls + urls[:2])}


def test_fingerprints_describe_the_edited_text(docs, corpus):
    got = {(r["doc_id"], r["n_chars"]): r for r in fingerprints.fingerprint_documents(docs).collect()}
    rows = sorted({(-1 if i is None else i, t or "") for i, t, *_ in corpus if i != 3}, reverse=True)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        if i not in (3, 4):  # 3 is there twice
            third = len(text) // 3
            row = got[None if i < 0 else i, len(text)]
            assert row["edited_sha256"] == hashlib.sha256((text[: len(text) - third] + after[:third]).encode()).hexdigest()
    by_text = {t or "": i for i, t, *_ in corpus if i is not None}
    first, copy = got[0, len(corpus[0][1])], got[by_text[corpus[0][1]], len(corpus[0][1])]
    assert first["fingerprint"] == copy["fingerprint"] and 0.2 < first["near_edited"] < 0.8 and first["near_next"] < 0.1


def test_common_extension_is_the_common_prefix():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 3, 500)
    b = np.concatenate([rng.integers(0, 3, 7), a[20:300], [9], a[:50]])
    left, right = map(prefix_hashes.PrefixHashes, (a, b))
    assert prefix_hashes.common_extension(left, 20, right, 7) == 280
    assert prefix_hashes.common_extension(left, 0, right, 288) == 50


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 8)).round(1)
    vectors[100:400] = vectors[100]
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [1.0, None]), (5100, [float("nan")] * 8), (5150, [float("inf")] * 8), (None, rows[0][1])]
    got = top_k.top_k(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(vectors * 256).astype(np.int64)
    want = {(q, rank + 1, int(v), int(whole[q] @ whole[v])) for q in range(0, 3000, 50)
            for rank, v in enumerate([v for v in np.lexsort((np.arange(3000), -(whole @ whole[q]))) if v != q][:5])}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert top_k.top_k(spark.createDataFrame(odd, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 50 == 0).count() == 0


def test_top_k_skips_segments_and_blocks_of_grouped_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(0, 20, 4000)] + rng.normal(size=(4000, 16)) * 0.02
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    asks = F.col("vec_id") % 50 == 0
    whole = np.floor(vectors * 256).astype(np.int64)
    want = {(q, rank + 1, int(v), int(whole[q] @ whole[v])) for q in range(0, 4000, 50)
            for rank, v in enumerate([v for v in np.lexsort((np.arange(4000), -(whole @ whole[q]))) if v != q][:5])}
    assert {tuple(r) for r in top_k.top_k(rows, asks, block_rows=20, segment_blocks=5).collect()} == want

    segments = top_k.pack_segments(top_k.integer_vectors(rows), asks, 100)
    sent = top_k.send_queries(top_k.search_home(segments, 5, 20), segments).select(F.sum(F.length("query_ids") / 8)).first()[0]
    assert sent < 80 * (segments.count() - 1) / 2  # fewer than half of all queries and other segments meet

    scored = []
    products = top_k._products
    monkeypatch.setattr(top_k, "_products", lambda queries, block: scored.append(len(queries)) or products(queries, block))
    order = np.argsort(np.argmin(((whole[:, None] - centres * 256) ** 2).sum(2), axis=1), kind="stable")
    top_k.best_in_segment(order[:40], whole[order[:40]].astype(float), order, whole[order].astype(float), 5, block_rows=50)
    assert sum(scored) < 40 * 80 / 4  # of 80 blocks a query


def test_disguised_words_are_restored_and_scored(spark):
    rng = random.Random(5)
    insults = ["idiot", "trash", "moron"]
    rows, labels = [], []
    for i in range(600):
        text = words(rng, 60)
        if toxic := i % 5 == 0:
            text[7:7] = insults[:2] if i % 2 else insults[1:]
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    hidden = [(9001, "you 1d10t and tr4sh"), (9002, "such an i d i o t and m-o-r-o-n"), (9003, None), (9004, ""), (9005, rows[1][1])]
    docs = spark.createDataFrame(rows + hidden, "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()}
    held = [(got[i]["predicted"], y) for i, y in labels if got[i]["held_out"]]
    assert all(got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, _ in labels)
    assert len(held) > 100 and np.mean([p == y for p, y in held]) > 0.97
    assert [got[i]["predicted"] for i in (9001, 9002, 9003, 9004, 9005)] == [1, 1, 0, 0, 0]


@pytest.mark.parametrize("seed", range(3))
def test_repeated_bytes_equal_brute_force(spark, docs, corpus, seed):
    if seed:
        rng = random.Random(seed)
        parts = ["".join(rng.choice("ab é") for _ in range(rng.randint(20, 150))) for _ in range(6)]
        corpus = [(i, "".join(rng.choices(parts, k=rng.randint(0, 8)))) for i in range(40)]
        docs = spark.createDataFrame(corpus, "doc_id bigint, text string").repartition(4)
    seen, want = set(), {}
    for i, text in sorted({(10**9 if r[0] is None else r[0], r[1] or "") for r in corpus}):
        data, gone = text.encode(), np.zeros(len(text.encode()), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        want[i] = int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), bytes(np.frombuffer(data, np.uint8)[~gone])
    got = repeated_bytes.drop_repeated_bytes(docs).collect()
    assert len(got) == len(corpus)
    assert all((r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[10**9 if r["doc_id"] is None else r["doc_id"]] for r in got)


def test_a_phrase_found_everywhere_is_spread(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "_CROWD", 50)
    rng = random.Random(6)
    phrase = "de7fed15f020e3a2dd5a21524038f34f"  # made up, with so low a hash that it is the anchor of all windows around it
    texts = [f"{rng.randbytes(40).hex()}{phrase}{rng.randbytes(40).hex()}" for _ in range(400)]
    texts += [texts[0][20:-20] + "!", "?" + texts[399][5:-30]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    by_bucket = repeated_bytes._by_bucket
    find, hash_ = repeated_bytes._find_runs(64), repeated_bytes._hash_windows(64)
    batch = pa.RecordBatch.from_pydict({"doc": range(402), "tie": [0] * 402, "text": texts})
    anchor = np.concatenate([b[0] for b in by_bucket(find([batch]))])
    common = np.bincount(np.unique(anchor, return_inverse=True)[1]).argmax()
    assert max((b[0] == np.unique(anchor)[common]).sum() for b in by_bucket(find([batch]))) < 40
    runs = [[{"start": 12, "n": 69, "anchor": 7, "crowded": True}]] * 400
    data = [zstandard.compress(t.encode()) for t in texts[:400]]
    batch = pa.RecordBatch.from_pydict({"doc": range(400), "tie": [0] * 400, "data": data, "runs": runs})
    assert max(len(b[0]) for b in by_bucket(hash_([batch]))) < 2 * 400 * 69 / 8
    got = {r["doc_id"]: r["kept"].decode() for r in repeated_bytes.drop_repeated_bytes(docs).collect()}
    assert got == dict(enumerate(texts[:400])) | {400: "!", 401: "?"}


def test_alike_surroundings_of_a_phrase_are_no_repeats(spark):
    # Made up so that the hashes of the two texts agree in their upper half.
    phrase = "de7fed15f020e3a2dd5a21524038f34f"
    texts = [f"7950bbcf599cc315cbfca890a4fba56818{phrase}6818951bf42f62cbc24d1d57e41fb030dd", f"af16f26f7d27a9303432b1e1549f6c1cca{phrase}1ccadb72a0bc80957f771a9d7231e853db"]
    got = repeated_bytes.drop_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["kept"].decode() for r in got} == dict(enumerate(texts))


@pytest.mark.parametrize("few", [1000, 0])
def test_texts_without_id_keep_apart(spark, monkeypatch, few):
    # Made up so that the hashes of the two texts without an id agree in their upper 16 bits.
    monkeypatch.setattr(repeated_bytes, "_FEW", few)
    line = "shared line " * 12
    got = repeated_bytes.drop_repeated_bytes(spark.createDataFrame([(1, line), (None, line + "8"), (None, "z2771 " * 30)], "doc_id bigint, text string")).collect()
    assert sorted(r["kept"].decode() for r in got) == ["8", "shared line ", "z2771 "]


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([0, 3, 10, 50, 400]), i * 7919) for i in range(3000)]
    got = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id int, source string, size bigint, row_hash bigint")).collect()
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in ("a", "b", "c", None)}
    weight, targets, left = dict(zip(sizes, (5, 2, 1, 5), strict=True)), {}, 1.5 * sum(sizes.values())
    while True:  # fill up the sources that a share by weight would overfill
        share = left / sum(weight[s] for s in sizes if s not in targets)
        full = [s for s in sizes if s not in targets and share * weight[s] > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
    for s in sizes:
        target = targets.get(s, share * weight[s])
        mine = [r for r in got if r["source"] == s]
        assert {round(r["target"], 3) for r in mine} == {round(target, 3)} and {r["source_size"] for r in mine} == {sizes[s]}
        assert abs(sum(r["size"] * r["copies"] for r in mine) - target) <= 400
    assert len(got) == 3000 and {r["copies"] for r in got} <= {0, 1, 2}


def test_word_count_parts_at_ascii_white_space_only(spark):
    texts = [None, "", "  ", "a", " a\tb\n\nc\x0bd\fe\rf ", "a\u00a0b c", "\u3000"]
    counts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(source_mix.word_count(F.col("t"))).collect()
    assert [r[0] for r in counts] == [0, 0, 0, 1, 6, 2, 1]


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(4)
    lexicon = words(rng, 150)
    rows = [(i, " ".join(w + ("" if i % 3 else "###") for w in rng.choices(lexicon, k=80))) for i in range(500)]
    docs = spark.createDataFrame([*rows, (9000, None), (9001, "")], "doc_id bigint, text string")
    model = quality.fit(docs, spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows], "doc_id bigint, quality int"))
    got = quality.score_quality(docs, model).collect()
    assert len(got) == 502 and all(0 <= r["score"] <= 1 for r in got)
    assert np.mean([r["predicted"] == int(r["doc_id"] % 3 > 0) for r in got if r["held_out"] and r["doc_id"] < 9000]) > 0.97


def test_labelled_sample_keeps_to_its_bytes(spark):
    docs = spark.createDataFrame([(i, "é" * 50) for i in range(90)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(90)], "doc_id bigint, quality int")
    whole = labelled_sample(docs, labels, "quality", {0: 20, 1: 20}, 100)
    assert labelled_sample(docs, labels, "quality", {0: 20, 1: 20}, 100, 2000) == whole and len(whole) == 40
    few = labelled_sample(docs, labels, "quality", {0: 20, 1: 20}, 100, 750)
    assert sorted(y for _, y in few) == [0] * 7 + [1] * 7


def test_only_lines_of_the_site_frame_go(spark):
    rows = [(i, "menu \nsame\nown text of page %d that goes on for a while" % i, "a") for i in range(20)]
    rows += [(100 + i, "menu\nother %d" % i, "b") for i in range(3)] + [(200 + i, "copy\nof it", None) for i in range(9)] + [(300, None, "a"), (301, "", "a")]
    got = {r["doc_id"]: r for r in line_dedup.drop_site_lines(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert all(got[i]["text"] == rows[i][1].split("\n")[2] and got[i]["n_dropped"] == 2 for i in range(20))
    assert all(got[i]["text"] == t and got[i]["n_dropped"] == 0 for i, t, _ in rows[20:])


def test_short_pages_lose_a_long_menu_and_near_copies_stay(spark):
    menu = "home | courses | teachers | schools | help\nall rights reserved by the owners of this site"
    rows = [(i, f"{menu}\n" + f"own text of page {i} " * 12) for i in range(20)] + [(100 + i, f"{menu}\nshort {i}") for i in range(8)]
    story = [f"line {n} of a story that was copied with small edits" for n in range(12)]
    rows += [(200 + i, "\n".join([*story[:i], f"edit {i}", *story[i + 1 :]])) for i in range(12)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id int, text string, source string")
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in line_dedup.drop_site_lines(docs).collect()}
    assert got == {i: (t.removeprefix(menu + "\n"), 2 * (i < 200)) for i, t in rows}


def test_packing_keeps_every_token_once(docs, corpus):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=128).toPandas()
    texts = {i: t or "" for i, t, *_ in corpus if i is not None and i != 3}
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        mine = pieces[pieces.doc_id == i].sort_values("piece")
        assert mine.length.sum() == len(ids) and (mine.length[1:] == 128).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(mine.start, mine.length, strict=True)] == mine.ids_crc32.tolist()
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 128
    assert placed.sequence_id.nunique() <= 1.05 * placed.length.sum() / 128 + 1


def test_end_of_text_marks_are_one_token(spark):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x  <|endoftext|><|endoftext|>\n\ny", "<|endoftext |> <|ENDOFTEXT|>", "one  <|endoftext|>  two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["length"], r["ids_crc32"]) for r in packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()}
    ids = [np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4") for t in texts]
    assert 50256 in ids[0] and got == {i: (len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)}


def test_best_filling_wastes_least():
    rng = random.Random(1)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        room = rng.randint(0, 60)
        sums = {0}
        for x in items:
            sums |= {s + x for s in sums if s + x <= room}
        filling = packing.best_filling({x: items.count(x) for x in items}, room)
        assert sum(k * n for k, n in filling.items()) == max(sums) and all(n <= items.count(k) for k, n in filling.items())


def test_plans_go_back_on_wasteful_fillings():
    counts = {9: 1000, 7: 1000, 2: 1000, 8: 2000, 3: 2000}
    rng = random.Random(8)
    tables = [(counts, 20, 2000), ({}, 20, 0)]
    for _ in range(20):  # cut from full sequences, so that no waste is needed
        table: dict[int, int] = {}
        for _ in range(3):
            a, b = sorted(rng.sample(range(1, 30), 2))
            for x in (a, b - a, 30 - b):
                table[x] = table.get(x, 0) + 50
        tables.append((table, 30, 150))
    for counts, capacity, fewest in tables:
        plan = packing.plan_sequences(counts, capacity)
        assert sum(times for times, _ in plan) == fewest
        assert all(sum(k * n for k, n in filling.items()) <= capacity for _, filling in plan)
        assert {k: sum(t * f.get(k, 0) for t, f in plan) for k in counts} == counts


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(1)
    a = np.sort(rng.integers(0, 2**63, 300).astype(np.uint64).repeat(rng.integers(1, 6, 300)))
    b = np.sort(np.concatenate([a[::2], a[:200], rng.integers(0, 2**63, 100).astype(np.uint64)]))
    x, y = bag_minhash.signatures([a, b], 20_000)
    ea, eb = map(set, (bag_minhash.elements(a).tolist(), bag_minhash.elements(b).tolist()))
    assert abs((x == y).mean() - len(ea & eb) / len(ea | eb)) < 0.015


def test_near_duplicates_equal_all_pairs(docs, corpus, monkeypatch):
    sets = [bag_minhash.elements(bag_minhash.shingles((r[1] or "").encode(), 5)) for r in corpus]
    root = bag_minhash.linked(sets, 0.8)
    want = {r[0]: min(corpus[j][0] for j in range(len(corpus)) if root[j] == root[i] and corpus[j][0] is not None) for i, r in enumerate(corpus)}
    for nodes in (4096, 2):  # with 2, buckets are cut into blocks
        monkeypatch.setattr(near_dedup, "BUCKET_NODES", nodes)
        got = near_dedup.near_duplicates(docs).collect()
        assert len(got) == len(corpus) and {r["doc_id"]: r["class_id"] for r in got} == want
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(f"n{i:03}", f"n{i + 1:03}") for i in range(60)] + [("x", "x"), ("y", "z")], "a string, b string")
    got = {r["node"]: r["root"] for r in components(links).collect()}
    assert got == {f"n{i:03}": "n000" for i in range(1, 61)} | {"z": "y"}


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert repeated_bytes.drop_repeated_bytes(empty).count() == 0
    assert near_dedup.near_duplicates(empty).count() == 0
    assert fingerprints.fingerprint_documents(empty).count() == 0
    assert line_dedup.drop_site_lines(empty).count() == 0
    assert source_mix.mix_sources(empty.selectExpr("doc_id", "source", "n_chars as size", "doc_id as row_hash")).count() == 0
    assert toxicity.toxicity_scores(empty, labels).count() == 0
    assert quality.score_quality(empty, quality.fit(empty, labels)).count() == 0
    if folder := os.environ.get("TOKENIZER_DIR"):
        assert packing.pack(empty, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
