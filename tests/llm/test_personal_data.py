import hashlib
import re
import time

import numpy as np

from shopflow.llm.personal_data import KINDS, accepted_cells, base_spans, document_personal_data, further_spans, redacted, votes

# Made-up addresses and numbers; the card numbers are public test numbers.
TEXTS = [
    None, "", "nothing here", "write to a.b+c@mail.example.com, or x@y", "a@b.com.x_y@z.w@q", "@@a@b.c", "é 10.0.0.1 and 300.1.1.1",
    "1.2.3.4.5.6.7.8 9.9.9", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "+1 (555) 010-9999 and +12 3", "+1+1 555 010 99 99-",
    "call (555) 210-9999 today", "call 555-210-9999", "mail me: jo at example dot com", "5500-0000-0000-0004 4111111111111111",
    "order 1234567890123456", "token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\"", "1" * 5000 + "." + "2" * 3000, "a" * 50_000 + "@b.co",
    "😀 a@b.co",
]


def plain_spans(text):
    """The strict patterns as written, one kind after the other."""
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0

    text, out = text or "", []
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15)]
    for kind, (pattern, ok) in enumerate(rules):
        out += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if ok(m[0])]
    return sorted(out)


def test_strict_spans_match_the_plain_patterns(spark, data_dir):
    short = [t for t in TEXTS if t and len(t) < 1000]
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("text is not null").collect()
    for text in short + [r.text for r in rows]:
        assert base_spans(text) == plain_spans(text)
    assert base_spans(TEXTS[-2]) == [(0, 0, 50_005)] and base_spans(TEXTS[-3]) == []


def test_long_numbers_and_many_candidates():
    assert base_spans("0" * 5000 + "1.1.1.01 0.0.0.0") == [(0, 1, 5008), (9 + 5000, 1, 5016)]
    many = "a@b.co 555-210-9999 jo at example dot com 1234 5678 9012 3456 " * 20_000  # made up
    start = time.process_time()
    base = base_spans(many)
    further = further_spans(many, base)
    assert len(base) >= 20_000 and len(further) == 60_000 and time.process_time() - start < 20
    assert further_spans("555-210-9999", [(0, 3, 5), (11, 3, 12)]) == further_spans("555-210-9999", [(0, 3, 1)]) == []


def test_report(spark, data_dir, scratch):
    spark.createDataFrame(list(enumerate(TEXTS * 3)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_personal_data(spark, scratch).collect()}
    assert len(got) == 3 * len(TEXTS)
    for i, text in enumerate(TEXTS):
        if text is None or len(text) < 1000:
            spans = plain_spans(text)
            assert [got[i][f"n_{name}"] for name in KINDS] == [sum(k == kind for _, k, _ in spans) for kind in range(4)]
            base = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
            assert got[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
            assert set(base.split(",")) - {""} <= set(got[i].spans.split(","))
    assert got[2].spans == "" and got[16].spans == ""


def test_classifier_accepts_announced_numbers_and_rejects_others():
    phone, order = "please call 555-210-9999", "order 1234567890123456"
    from shopflow.llm.personal_data import cell
    good, bad = cell(phone, (12, 3, 24)), cell(order, (6, 2, 22))
    strict = cell("card 4111111111111111", (5, 2, 21))
    assert votes(order, 6, 2, 22)[0] == -1
    accepted = accepted_cells(np.array([good, bad, strict]), np.array([50, 40, 60]))
    assert good in accepted and strict in accepted and bad not in accepted


# Made-up addresses.
SPELLED = ["john at example dot com", "john [at] example [dot] com", "john(at)example(dot)com", "john [at] example.com", "john at example.com",
           "john (at) mail.example dot com", "JOHN AT EXAMPLE DOT COM", "john@example dot com", "john {at} example {dot} com", "john [ at ] 163.com"]


def test_spelled_out_addresses(spark):
    for own in SPELLED:
        assert further_spans(f"Please mail {own}. Thanks", []) == [(12, 0, 12 + len(own))]
    for prose in ("We met at noon. Then we left at 10.30 or at 5.", "at example.com", "a dot at the end"):
        assert further_spans(prose, []) == []
    texts = [f"Please mail {own}. Thanks" for own in SPELLED] + ["write to jo@example.com"] * 20 + ["Look at home.Then go"] * 5
    got = [r.text for r in redacted(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got == ["Please mail <email>. Thanks"] * len(SPELLED) + ["write to <email>"] * 20 + ["Look at home.Then go"] * 5


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, found int")
    got = {r.doc_id: r for r in redacted(docs).collect()}
    assert got[0].text is None and got[2].text == "nothing here" and got[5].found == 5
    assert got[3].text == "write to <email>, or x@y" and got[19].text == "😀 <email>"
    assert redacted(docs.limit(0)).count() == 0
