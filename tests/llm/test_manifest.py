"""The document manifest against a plain version. All rows are made up for the tests."""

import random
import zlib
from hashlib import sha256

from paysight.llm import manifest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, leaf string, root int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(i, source, lang, n_chars, text) -> str:
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n_chars, text)]
    return digest("".join(values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root over ``nodes``, and for each the nodes before and after it, level by level."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            first = at[k] // 16 * 16
            path.append((nodes[first : at[k]], nodes[at[k] + 1 : first + 16]))
            at[k] //= 16
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = [(r, leaf_of(r[0], r[3], r[2], r[4], r[1])) for r in rows if r[3] == source]
        own.sort(key=lambda x: (x[0][0] is not None, x[0][0] or 0, x[1]))
        trees[source] = own, *tree([leaf for _, leaf in own])
    root, upper = tree([trees[s][1] for s in sources])
    found = []
    for source, top in zip(sources, upper):
        own, subroot, paths = trees[source]
        for (row, leaf), path in zip(own, paths):
            path = path + top
            again = leaf
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = row[1] and "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1])
                again = leaf_of(row[0], row[3], row[2], row[4], text)
            for before, after in path:
                again = digest("".join([*before, again, *after]))
            proof = digest("".join(x for before, after in path for x in before + after))
            found.append((str(row[0]), leaf, subroot, root, proof, again, again == root))
    return sorted(found)


def check(spark, folder, rows):
    spark.createDataFrame([(*r, "clash", 1) for r in rows], DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    found = manifest.document_manifest(spark, str(folder)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == expected(rows)


def test_manifest_matches_the_plain_version(spark, tmp_path):
    random_ = random.Random(4)
    ids = random_.sample(range(-3000, 60_000), 1100)
    # Sources of 1, 16, 17, 256, 257 and the remaining documents.
    sizes = [("a", 1), (None, 16), ("é", 17), ("B", 256), ("b", 257), ("z", 553)]
    sources = [s for s, n in sizes for _ in range(n)]
    rows = [(i, random_.choice(["Text É", "plain", None, ""]), None, s, i % 7) for i, s in zip(ids, sources)]
    check(spark, tmp_path, rows)


def test_ids_that_repeat_or_are_missing(spark, tmp_path):
    rows = [(k % 40, f"T{k % 90}", "xx", "s", None) for k in range(300)]
    rows += [(None, f"t{k}", "xx", "s", None) for k in range(40)] + [(2**62, "far", None, "s", 1), (-(2**62), "far", None, "s", 1)]
    check(spark, tmp_path, rows)


def test_small_tables(spark, tmp_path):
    check(spark, tmp_path / "one", [(5, "One", None, None, 3)])
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert manifest.document_manifest(spark, f"{tmp_path}/none").collect() == []


def test_many_sources(spark, tmp_path):
    check(spark, tmp_path, [(k, "Text", None, f"s{k % 300}", None) for k in range(600)])
