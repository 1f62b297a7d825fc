"""Exact copies, near copies and repeated passages against brute force."""

import numpy as np
import pytest
import xxhash

from cinefold.llm import components, exact_dedup, simhash, suffix_dedup
from cinefold.workspace import fresh_dir


def test_exact_copies_and_a_second_batch(spark, documents):
    path = fresh_dir(spark, "digest-index")
    rows = exact_dedup.deduplicate(documents, exact_dedup.DigestIndex(spark, path)).collect()
    assert len(rows) == documents.count()
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[2].keep_id, by_id[2].group_size, by_id[2].kept) == (1, 2, False)
    assert by_id[5].keep_id == 4 and by_id[6].kept and by_id[None].kept
    later = spark.createDataFrame([(0, by_id and "new text"), (70, None)], "doc_id long, text string")
    again = exact_dedup.deduplicate(later, exact_dedup.DigestIndex(spark, path)).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in again} == {0: (0, True), 70: (4, False)}


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    rows = [(1, "same"), (1, "same"), (2, "same"), (2, "only here"), (None, "same"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, row int")
    for drop in (exact_dedup.drop_exact_copies, simhash.drop_near_copies):
        assert sorted((r.text, r.doc_id) for r in drop(docs).collect()) == [("no id", None), ("only here", 2), ("same", 1)]


def test_index_opened_with_another_bucket_count(spark):
    path = fresh_dir(spark, "digest-index")
    batch = spark.range(300).selectExpr("id as doc_id", "cast(id as string) as text")
    assert exact_dedup.deduplicate(batch, exact_dedup.DigestIndex(spark, path, 4)).where("kept").count() == 300
    copies = batch.selectExpr("doc_id + 1000 as doc_id", "text")
    assert exact_dedup.deduplicate(copies, exact_dedup.DigestIndex(spark, path, 16)).where("kept").count() == 0


def test_fingerprint_by_definition():
    text = "One two THREE four five six\nseven  two three four"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) == wanted
    assert simhash.simhash("a B") == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_close_rows_finds_every_pair():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 2**63, 60, np.uint64)
    b = np.concatenate([a ^ np.uint64(0b1011), a ^ np.uint64(0b110111), rng.integers(0, 2**63, 60, np.uint64)])
    found = {(int(i), int(j)) for rows, columns in simhash.close_rows(a, b, 4) for i, j in zip(rows, columns)}
    assert found == {(i, j) for i in range(60) for j in range(180) if int(a[i] ^ b[j]).bit_count() <= 4}


def test_links_across_tiles_form_whole_groups(spark):
    chain = [(1 << (3 * k)) - 1 for k in range(20)]  # neighbours differ by three bits
    prints = spark.createDataFrame([(v, 100 + k) for k, v in enumerate(chain)], "fingerprint long, node long")
    groups = components.connected_components(simhash.links(prints, 4, tile_rows=1)).collect()
    assert {r.node: r.component for r in groups} == {100 + k: 100 for k in range(20)}


def test_near_copies(documents):
    rows = simhash.near_duplicates(documents).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == documents.count()
    assert groups[1] == groups[2] == groups[3] == 1 and groups[4] == groups[5] == groups[6] == 4 and groups[8] == 8
    kept = [r.doc_id for r in simhash.drop_near_copies(documents).collect()]
    assert {1, 4, 7, None} <= set(kept) and not {2, 3, 5, 6} & set(kept)
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_repeated_passages(documents):
    rows = suffix_dedup.repeated_passages(documents.where("doc_id <> 7").dropDuplicates(["doc_id"])).collect()
    found = {r.doc_id: (r.start_word, r.n_words, r.first_doc_id) for r in rows}
    assert found == {1: (0, 120, 1), 2: (0, 120, 1), 3: (0, 120, 1), 8: (30, 60, 8), 9: (30, 60, 8)}
    assert suffix_dedup.repeated_passages(documents.limit(0)).count() == 0


def passages(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return sorted(map(tuple, suffix_dedup.repeated_passages(docs).collect()))


def passages_by_brute_force(texts, least_words=50):
    """Every run of words looked up in all documents; runs that follow each other and have the same first document are joined."""
    words = {i: (text or "").split() for i, text in texts.items()}
    holders = {}
    for i, ws in words.items():
        for at in range(len(ws) - least_words + 1):
            holders.setdefault(tuple(ws[at : at + least_words]), set()).add(i)
    found = []
    for i, ws in words.items():
        open_passages = {}
        for at in range(len(ws) - least_words + 1):
            held = holders[tuple(ws[at : at + least_words])]
            if len(held) > 1:
                start, last = open_passages.get(min(held), (at, at - 1))
                if last < at - 1:
                    found.append((i, start, last + least_words - start, min(held)))
                    start = at
                open_passages[min(held)] = start, at
        found += [(i, start, last + least_words - start, first) for first, (start, last) in open_passages.items()]
    return sorted(found)


def made_up(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def test_passage_that_ends_in_a_line_of_hundreds_of_documents(spark):
    line = made_up("line", 40)
    texts = {i: f"{made_up(f'a{i}_', 30)} {line} {made_up(f'b{i}_', 30)}" for i in range(400)}
    pairs = [(i, i % 200) for i in (*range(100, 120), *range(300, 320))]
    for i, first in pairs:
        texts[i] = f"{made_up(f'a{i}_', 30)} {made_up(f'shared{first}_', 15)} {line} {made_up(f'b{i}_', 30)}"
    assert passages(spark, texts) == [(i, 30, 55, first) for i, first in pairs]


def test_first_document_holds_the_whole_passage(spark):
    a, b, line = made_up("a", 60), made_up("b", 60), made_up("line", 20)
    shared = f"{made_up('c', 20)} {line} {made_up('d', 20)}"
    texts = {1: a, 2: b, 3: f"{made_up('e', 40)} {line} {made_up('f', 40)}", 5: f"{a} {b}", 100: shared, 200: shared}
    assert passages(spark, texts) == [(1, 0, 60, 1), (2, 0, 60, 2), (5, 0, 60, 1), (5, 60, 60, 2), (100, 0, 60, 100), (200, 0, 60, 100)]


def test_long_texts_of_one_repeated_word(spark):
    text = "then " + "And " * 50_000 + "then"
    assert passages(spark, {1: text, 2: text}) == [(1, 0, 50_002, 1), (2, 0, 50_002, 1)]


@pytest.mark.parametrize("tasks", [1, 7])
def test_passages_of_made_up_texts_match_brute_force(spark, tasks):
    rng = np.random.default_rng(tasks)
    pool = [made_up(f"p{k}_", 90).split() for k in range(12)] + [["and"] * 70, ["to", "and"] * 40]
    texts = {0: None, 1: "", 2: "short"}
    for i in range(3, 160):
        parts = []
        for k in rng.integers(0, len(pool), 4):
            start = rng.integers(0, 40)
            part = list(pool[k][start : start + rng.integers(20, 90)])
            if rng.random() < 0.3:
                part[rng.integers(len(part))] = f"edit{i}"
            parts += part
        texts[i] = " ".join(parts)
    docs = spark.createDataFrame([*texts.items(), (5, texts[5]), (None, texts[6])], "doc_id long, text string").repartition(tasks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that neighbours lie in different tasks
    try:
        found = sorted(map(tuple, suffix_dedup.repeated_passages(docs).collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == passages_by_brute_force(texts)


def test_adjoining_passages_of_different_documents_stay_apart(spark):
    a, b = made_up("a", 60), made_up("b", 60)
    assert passages(spark, {1: f"{a} x {b}", 2: f"{a} {b}"}) == [(1, 0, 60, 1), (1, 61, 60, 1), (2, 0, 60, 1), (2, 60, 60, 1)]
