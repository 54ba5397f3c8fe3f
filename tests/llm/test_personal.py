"""Plain forms against a plain scan, disguises against what they stand for. All personal data here is made up."""

import hashlib
import re

import pytest

from shelfstar.llm import jobs, personal


def luhn(digits):
    total = 0
    for k, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + k % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def digits_of(text):
    return re.sub("[^0-9]", "", text)


FORMS = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits_of(s)) <= 19 and luhn(digits_of(s))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits_of(s)) <= 15),
)


def plain_spans(text):
    found = [(m.start(), k, m.end()) for k, (form, good) in enumerate(FORMS) for m in re.finditer(form, text or "") if good(m[0])]
    return [f"{personal.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plain_forms_match_a_plain_scan(spark, data_dir, folder):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()}
    rows = jobs.personal_spans(spark, f"{data_dir}/{folder}").collect()
    assert len(rows) >= len(texts) and any(r["n_email"] for r in rows)
    for r in rows:
        base = plain_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        counts = [sum(s.startswith(f"{k}:") for s in base) for k in personal.PLAIN_KINDS]
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == counts
        assert r["spans"] == ",".join(base)  # the tables hold no disguises


def test_close_and_broken_forms(spark):
    texts = [
        "a@b.c%d@e.f x@y @z.de a@@b.c me@host..com u@a-.b-.c. %@1.2",
        "1.2.3.4.5.6.7.8 256.1.1.1 0255.000.1.1 1.2.3. 1234567.1.1.1",
        "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111 5 5 5500 0000 0000 0004",
        "+49 (0) 170 555-0101. +1 2 +123456789012345678 ++49 170 5550101)",
        "x" * 200_000 + "@" + "y." * 50_000,
        "1" * 200_000 + ".1.1",
        "+" + "1 (" * 50_000,
        "@" * 50_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in personal.find_personal(docs).collect():
        found = [f"{s['kind']}:{s['start']}:{s['end']}" for s in r["personal"]]
        # The plain scan takes too long for the long texts, of which one holds an address.
        assert found == (plain_spans(r["text"]) if len(r["text"]) < 1000 else ["email:0:300000"] * r["text"].startswith("xx"))


DISGUISED = {
    "write to jane dot roe at example dot com, please": "jane dot roe at example dot com",
    "mail jane.roe [at] example (dot) org!": "jane.roe [at] example (dot) org",
    "größe jаne@exаmple.com ok": "jаne@exаmple.com",  # with Cyrillic letters
    "zero jane@​example.com": "jane@​example.com",  # with an invisible space
    "call plus four nine one seven zero five five five zero one zero one now": "plus four nine one seven zero five five five zero one zero one",
    "host one nine two dot one six eight dot zero dot one is up": "one nine two dot one six eight dot zero dot one",
    "card ４１１１ 1111 1111 1111.": "４１１１ 1111 1111 1111",
    "vier eins eins eins 1111 1111 1111": "vier eins eins eins 1111 1111 1111",
}


def test_disguises_are_found_where_they_stand(spark):
    docs = spark.createDataFrame(list(enumerate(DISGUISED)), "doc_id bigint, text string")
    for r in personal.find_personal(docs).collect():
        hidden = [r["text"][s["start"] : s["end"]] for s in r["personal"] if s["kind"].startswith("hidden")]
        assert hidden == [DISGUISED[r["text"]]]


def test_plain_prose_is_left_alone(spark):
    texts = [
        "Look at the dot product of two vectors at example.com, or meet me at noon.",
        "One two three four five six seven eight nine ten, said the child at the point of no return.",
        "Version 1.2.3 of (dot) files; see [at] the end. Un deux trois quatre cinq six.",
        "Москва и область: один два три",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert all(r["personal"] == [] for r in personal.find_personal(docs).collect())


def test_odd_rows_and_masks(spark, odd_docs, no_docs):
    rows = personal.find_personal(odd_docs.withColumnRenamed("label", "personal"))
    assert rows.count() == odd_docs.count() and all(r["personal"] == [] for r in rows.collect())
    assert personal.find_personal(no_docs).count() == 0
    docs = spark.createDataFrame([(1, "x", "a@b.de, jаne@b.de or +49 170 5550101"), (2, "y", None)], "doc_id int, _row string, text string")
    masked = personal.mask_personal(docs)
    assert masked.columns == docs.columns
    assert [tuple(r) for r in masked.orderBy("doc_id").collect()] == [(1, "x", "[email], [email] or [phone]"), (2, "y", None)]
