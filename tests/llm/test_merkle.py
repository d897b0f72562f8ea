"""The dataset manifest against a tree built row by row. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cardiorisk.llm import merkle

ROWS = "doc_id long, lang string, text string, tree int, path string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    values = [row[0], row[1], row[2]]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], width: int) -> tuple[str, list[str]]:
    """The top over ``nodes``, and for each of them the siblings of its path."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            first = p - p % width
            beside[i] += "".join(n for j, n in enumerate(nodes[first : first + width], first) if j != p)
        at = [p // width for p in at]
        nodes = [digest("".join(nodes[i : i + width])) for i in range(0, len(nodes), width)]
    return nodes[0], beside


def expected(rows: list[tuple], width: int) -> list[tuple]:
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: climb([leaf(r) for r in sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))], width) for g in order}
    root, above = climb([own[g][0] for g in order], width)
    return sorted(
        (leaf(r), own[g][0], root, digest(own[g][1][i] + above[k]))
        for k, g in enumerate(order)
        for i, r in enumerate(sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))))
    )


def rows(sizes: dict) -> list[tuple]:
    out = [(i, lang, f"text {i}" if i % 5 else None, 1, "x") for lang, n in sizes.items() for i in range(n)]
    return [*out, (None, "aa", "", None, None)] if "aa" in sizes else out


@pytest.mark.parametrize(("sizes", "width"), [({"aa": 70, None: 9, "é": 1, "b": 8}, 8), ({"zz": 1}, 8), ({"q": 30, "r": 5}, 2), ({f"l{i}": 3 for i in range(11)}, 3)])
def test_manifest_equals_tree(spark, sizes, width):
    data = rows(sizes)
    data += data[:2]  # repeated rows
    leaves = spark.createDataFrame(data, ROWS).withColumn("leaf", merkle.row_digest(*map(F.col, ("doc_id", "lang", "text"))))
    proved = merkle.with_proofs(leaves, "lang", "doc_id", width)
    got = proved.select("leaf", "subroot", "root", merkle.proof_digest(F.col("path")), merkle.folded(F.col("leaf"), F.col("path")).alias("again"), merkle.folded(F.sha2("leaf", 256), F.col("path")).alias("forged")).collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(data, width)
    assert all(r["again"] == r["root"] != r["forged"] for r in got)
    assert {"tree", "doc_id", "text"} < set(proved.columns)


def test_empty_manifest(spark):
    assert merkle.with_proofs(spark.createDataFrame([], ROWS + ", leaf string"), "lang", "doc_id").count() == 0
