"""The manifest against plain trees over the same rows."""

import string
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfstar.llm import manifest


def tampered_digest():
    """Digests of a fifth of the rows with their text in lower case."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, manifest.row_digest(text=lower))


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def told(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf_of(row, text):
    return digest(*(told(text if c == "text" else row[c]) for c in manifest.FIELDS))


def plain_tree(leaves):
    """The root, and for each leaf its siblings level by level with its place among them."""
    nodes, paths = [(leaf, [k]) for k, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for first in range(0, len(nodes), 16):
            run = nodes[first : first + 16]
            for slot, (_, below) in enumerate(run):
                for k in below:
                    paths[k].append((slot, [n for i, (n, _) in enumerate(run) if i != slot]))
            above.append((digest(*(n for n, _ in run)), [k for _, below in run for k in below]))
        nodes = above
    return nodes[0][0], paths


def plain_audit(rows):
    def tampered(row):
        changed = row["text"] is not None and row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"]) if changed else row["text"]

    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = [(r["doc_id"], leaf_of(r, r["text"]), leaf_of(r, tampered(r))) for r in rows if r["source"] == source]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append((own, *plain_tree([leaf for _, leaf, _ in own])))
    root, upper = plain_tree([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, paths), above in zip(trees, upper):
        for (doc_id, leaf, presented), path in zip(own, paths):
            folded = presented
            for slot, others in path + above:
                folded = digest(*others[:slot], folded, *others[slot:])
            proof = digest(*(n for _, others in path + above for n in others))
            out.append((doc_id, leaf, subroot, root, proof, folded, folded == root))
    return out


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_proofs_equal_those_of_plain_trees(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    found = manifest.audit(docs, tampered_digest()).collect()
    assert ordered(found) == ordered(plain_audit(docs.collect()))
    assert 0 < sum(not r["verified"] for r in found) < len(found) / 3


def test_odd_rows_have_leaves_of_their_own(spark, odd_docs, no_docs):
    found = manifest.audit(odd_docs, tampered_digest()).collect()
    assert ordered(found) == ordered(plain_audit(odd_docs.collect()))
    assert manifest.audit(no_docs, tampered_digest()).count() == 0
    one = manifest.audit(odd_docs.filter("doc_id = 7"), F.lit(None).cast("string")).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["verified"] and one["proof_sha256"] == digest()


def test_large_trees_span_several_logs(spark):
    # Made-up rows: one source has nearly all of them, so that its tree needs three logs.
    rows = spark.range(70_000).selectExpr(
        "id doc_id", "if(id % 997 = 0, 'b', 'a') source", "'en' lang", "id n_chars", "concat('Row ', id) text"
    )
    found = manifest.audit(rows, tampered_digest()).collect()
    assert ordered(found) == ordered(plain_audit(rows.collect()))


@pytest.mark.parametrize("count", [1, 2, 16, 17, 255, 256])
def test_places_in_a_log_follow_from_subtree_sizes(count):
    leaves = [digest(str(k)).encode() for k in range(count)]
    levels = manifest.height(count)
    log = manifest.write_log(leaves, levels)
    nodes, seen = leaves, 0
    for level in range(levels + 1):
        for index, node in enumerate(nodes):
            place = 64 * manifest.log_place(level, index, count)
            assert log[place : place + 64] == node
        seen += len(nodes)
        nodes = [sha256(b"".join(nodes[k : k + 16])).hexdigest().encode() for k in range(0, len(nodes), 16)]
    assert len(log) == 64 * seen
