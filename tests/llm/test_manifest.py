"""The distributed tree equals one built in memory.  All documents are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from staymart.llm.manifest import BLOCK, build_levels, changed_top, verify_copies

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 3])) for i in range(0, len(out[-1]), 3)])
    return out


def runs(tree: list[list[str]], place: int) -> list[tuple[list[str], list[str]]]:
    found = []
    for level in tree[:-1]:
        first = place // 3 * 3
        found.append((level[first:place], level[place + 1 : first + 3]))
        place //= 3
    return found


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))) for s in sources]
    trees = [levels([leaf(r, r[4]) for r in m]) for m in members]
    top = levels([t[-1][0] for t in trees])
    out = []
    for n, (tree, member) in enumerate(zip(trees, members, strict=True)):
        for i, row in enumerate(member):
            path = runs(tree, i) + runs(top, n)
            folded = leaf(row, row[5])
            for before, after in path:
                folded = digest("".join([*before, folded, *after]))
            proof = digest("".join(x for before, after in path for x in before + after))
            out.append((row[0], tree[0][i], tree[-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    return out


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def check(spark, rows: list[tuple], partitions: int = 5) -> None:
    documents = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    documents = documents.withColumn("tree", F.lit("own")).withColumn("place", F.lit(1)).withColumn("my col", F.lit(0))
    assert in_order(verify_copies(documents, "received_text").collect()) == in_order(expected(rows))


def test_odd_rows(spark):
    rows = [(i, s, "en", 3, "a\nb", "ab" if i % 3 else "a\nb") for s in ("x", "é", "Z", "") for i in range(len(s.encode()) * 9 + 1)]
    rows += [(7, None, None, None, None, None), (None, None, "", 0, "", ""), (7, None, "de", 1, "q", None)]
    check(spark, [*rows, rows[0], (0, "x", "en", 3, "another text", "another text")])


def test_a_single_document_is_its_own_root(spark):
    check(spark, [(1, "only", "en", 1, "a", "b")])


def test_sources_of_more_than_one_block(spark):
    large = [(i, "large", "en", i, f"text {i}", f"text {i}" if i % 7 else "changed") for i in range(BLOCK + 2)]
    check(spark, [*large, *((i, "small", "en", 1, "a", "a") for i in range(4))])


def test_empty_table(spark):
    assert verify_copies(spark.createDataFrame([], SCHEMA), "received_text").count() == 0


def test_versions_leave_the_published_tree_alone():
    tree = build_levels([digest(str(i)) for i in range(20)], 0)
    before = [list(level) for level in tree]
    changed = changed_top(tree, 13, digest("new"))
    assert changed != tree[-1][0] and tree == before
    assert changed == levels([digest("new" if i == 13 else str(i)) for i in range(20)])[-1][0]
