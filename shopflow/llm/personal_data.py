"""Find personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns give the base spans, which are always reported. Wider patterns
give further candidates, such as "name at host dot com" or a phone number
without a country code. Four labelers vote on every candidate or abstain:

- format: does the text meet the strict rule of its kind (checksum, ranges, digits)?
- gazetteer: does it start or end like real ones (issuer, top-level domain, area code)?
- context: do words just before it announce such data, or something else?
- surroundings: does it stand alone, or inside a longer token?

Expectation-maximisation estimates each labeler's reliability for each kind from
the votes of the whole corpus, and a logistic classifier is trained on the
resulting probabilities. It sees the votes and the candidate's shape, all of
which take few values, so the corpus reaches the driver as a short tally.

Edge cases: a null or empty text has no spans; repeated rows are reported each;
an empty table gives an empty result; other columns are not used. Positions
count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import table
from shopflow.session import stored

KINDS = ("email", "ip", "card", "phone")
THRESHOLD = 0.9

_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Every IP address, card and phone number lies inside one such stretch.
_NUMERIC = re.compile(r"[+0-9][\x20().+0-9-]{6,}")
#: A match can't start inside a run of digits: it would also start at the run's first digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
#: "at" and a domain, of which at least one part is written unlike a plain address. Plain dots count before a part with letters.
_SPELLED_DOMAIN = re.compile(r"(?:\x20{1,2}(?:at|AT)\x20|[\[({]\x20?(?:at|AT|@)\x20?[\])}]|@)\x20?[A-Za-z0-9-]{1,63}"
                             r"(?:(?:\x20{1,2}(?:dot|DOT)\x20{1,2}|\x20?[\[({]\x20?(?:dot|DOT|\.)\x20?[\])}]\x20?)[A-Za-z0-9-]{2,63}"
                             r"|\.(?=[0-9.-]{0,64}[A-Za-z])[A-Za-z0-9-]{2,63})+")
#: What tells a disguised address from prose such as "look at example.com".
_DISGUISED = re.compile(r"[@\[({]|\x20(?:dot|DOT)\x20")

#: Words that announce each kind, and words that announce other numbers or names.
CONTEXT = {
    "email": ("email", "e-mail", "mail", "contact", "write", "mailto"),
    "ip": ("ip", "host", "server", "address", "client", "from"),
    "card": ("card", "visa", "mastercard", "credit", "debit", "payment"),
    "phone": ("phone", "tel", "telephone", "call", "mobile", "fax", "cell"),
}
OTHER_CONTEXT = ("order", "id", "token", "version", "isbn", "serial", "ref", "invoice", "tracking", "key")
#: First digits of the large card issuers' numbers.
CARD_ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "22", "23", "24", "25", "26", "27")
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "cn", "eu", "info")

_WORD = re.compile(r"[A-Za-z-]+")


def passes_checksum(digits: str) -> bool:
    """The Luhn check of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def valid(kind: str, text: str) -> bool:
    """The strict rule that a match of the kind's pattern must meet."""
    if kind == "ip":
        parts = [part.lstrip("0") for part in text.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    if kind == "card":
        digits = _digits(text)
        return 12 <= len(digits) <= 19 and passes_checksum(digits)
    return kind != "phone" or 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of all spans that meet the strict rules, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for stretch in _NUMERIC.finditer(text):
        for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, stretch.start(), stretch.end())
                      if valid(KINDS[kind], m[0])]
    return sorted(found)


def _spelled_emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for domain in _SPELLED_DOMAIN.finditer(text):
        end = domain.start() - (text[max(done, domain.start() - 1):domain.start()] == " ")
        start = end
        while start > max(done, end - 64) and text[start - 1] in _LOCAL:
            start -= 1
        if start < end:
            done = domain.end()
            yield start, done


def further_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates of the wider patterns that don't touch a base span."""
    found = []
    for stretch in _NUMERIC.finditer(text):
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text, stretch.start(), stretch.end())
                  if 13 <= len(_digits(m[0])) <= 19]
        found += [(m.start(), 3, m.end()) for m in _LOCAL_PHONE.finditer(text, max(0, stretch.start() - 1), stretch.end())]
    found += [(start, 0, end) for start, end in _spelled_emails(text)]
    starts = [start for start, _, _ in base]
    reach = [0, *accumulate((end for _, _, end in base), max)]  # the last end of the first spans
    return [span for span in sorted(found) if reach[bisect_left(starts, span[2])] <= span[0]]


def votes(text: str, start: int, kind: int, end: int) -> tuple[int, int, int, int]:
    """The four labelers' votes on a candidate: 1 for, -1 against, 0 abstains."""
    name, own = KINDS[kind], text[start:end]
    digits, prose = _digits(own), False
    if name == "email":
        last = re.split(r"[^A-Za-z0-9]+", own.rstrip(")] "))[-1].lower()
        form, listed = (1 if "@" in own else 0), (1 if last in TOP_LEVEL_DOMAINS else 0)
        prose = not _DISGUISED.search(own)
        if prose:
            form, listed = -1, listed or -1
    elif name == "card":
        form, listed = (1 if passes_checksum(digits) else -1), (1 if digits.startswith(CARD_ISSUERS) else -1)
    elif name == "phone":
        form, listed = (1 if own.startswith("+") else 0), (1 if digits[-10] not in "01" else -1) if len(digits) >= 10 else 0
    else:
        form, listed = 1, (-1 if own.startswith(("0.", "1.", "2.")) else 0)
    before = [w.lower() for w in _WORD.findall(text, max(0, start - 30), start)][-3:]
    context = 1 if any(w in CONTEXT[name] for w in before) else -1 if any(w in OTHER_CONTEXT for w in before) else 0
    inside = any(c.isalnum() or c in "_=/\"" for c in text[max(0, start - 1):start] + text[end:end + 1])
    # Prose stands alone just as an address does.
    return form, listed, context, -1 if inside else 0 if prose else 1


def cell(text: str, span: tuple[int, int, int]) -> int:
    """Kind, votes and shape of a candidate in one number below 4 * 3**4 * 2 * 2."""
    start, kind, end = span
    code = kind
    for vote in votes(text, *span):
        code = 3 * code + vote + 1
    own = text[start:end]
    return 4 * code + 2 * any(c in " -" for c in own) + (len(own) > 15)


def _cells(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind, votes and shape of cells."""
    code = codes // 4
    return code // 81, np.stack([code // 3**k % 3 - 1 for k in (3, 2, 1, 0)], axis=1), np.stack([codes // 2 % 2, codes % 2], axis=1)


def accepted_cells(codes: np.ndarray, counts: np.ndarray, threshold: float = THRESHOLD, steps: int = 300) -> list[int]:
    """Cells whose candidates are personal data, by a classifier trained on the labelers' estimated reliabilities."""
    if not len(codes):
        return []
    kinds, cast, shape = _cells(codes)
    truth = np.full(len(codes), 0.5)
    for kind in np.unique(kinds):
        own = kinds == kind
        v, n = cast[own], counts[own].astype(float)
        prior, right = 0.5, np.array([0.9, 0.7, 0.8, 0.7])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + v @ np.log(right / (1 - right)))))
            agree = (v == 1) * p[:, None] + (v == -1) * (1 - p[:, None])
            # Imagined votes keep labelers better than chance and short of certainty.
            right = np.clip((n @ agree + 8) / (n @ (v != 0) + 10), 0.55, 0.99)
            prior = np.clip((n @ p + 1) / (n.sum() + 2), 0.05, 0.95)
        truth[own] = p
    features = np.concatenate([np.eye(len(KINDS))[kinds], (np.eye(len(KINDS))[kinds][:, :, None] * cast[:, None, :]).reshape(len(codes), -1),
                               shape], axis=1).astype(float)
    weights, share = np.zeros(features.shape[1]), np.sqrt(counts.astype(float))
    for _ in range(50):  # Newton steps on the regularised log-likelihood
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (share * (truth - p)) - 0.1 * weights
        curve = (features.T * (share * p * (1 - p))) @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return [int(c) for c, p in zip(codes, 1 / (1 + np.exp(-features @ weights))) if p >= threshold]


def with_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, found): candidates of every row as structs of start, kind, end, base and cell."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()),
                                   ("cell", pa.int32())]))
        for batch in batches:
            found = []
            for own in batch.column("text"):
                own = own.as_py() or ""
                base = base_spans(own)
                found.append([dict(zip(("start", "kind", "end", "base", "cell"), (*span, is_base, cell(own, span))))
                              for is_base, spans in ((True, base), (False, further_spans(own, base))) for span in spans])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, kind)], ["key", "found"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(find, "key long, found array<struct<start: int, kind: int, end: int, base: boolean, cell: int>>"
                           ).withColumnRenamed("key", key)


def trained_cells(candidates: DataFrame, threshold: float = THRESHOLD) -> list[int]:
    """Fit labelers and classifier to a table of candidates; see `accepted_cells`."""
    tally = sorted(candidates.select(F.explode("found.cell").alias("cell")).groupBy("cell").count().collect())
    return accepted_cells(np.array([r[0] for r in tally], dtype=int), np.array([r[1] for r in tally]), threshold)


def redacted(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with each span replaced by its kind in angle brackets; all other columns stay."""
    accepted = set(trained_cells(stored(with_candidates(docs, key, text), "span-candidates")))
    place = docs.columns.index(text)

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own in batch.column(place):
                own = own.as_py()
                if own:
                    base = base_spans(own)
                    spans = sorted(base + [s for s in further_spans(own, base) if cell(own, s) in accepted])
                    parts, done = [], 0
                    for start, kind, end in spans:
                        if end > done:
                            parts += [own[done:start], f"<{KINDS[kind]}>"] if start >= done else []
                            done = end
                    own = "".join([*parts, own[done:]])
                out.append(own)
            yield batch.set_column(place, batch.schema.field(place), pa.array(out, batch.schema.field(place).type))

    return docs.mapInArrow(replace, docs.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of strict spans for each kind, a digest of them, and all spans with those the classifier adds."""
    candidates = stored(with_candidates(table(spark, tables_dir, "documents")), "span-candidates")
    accepted = trained_cells(candidates)
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")

    base = F.filter("found", lambda s: s.base)

    def number(kind):
        # A second parameter of the condition would be the place in the array.
        return F.size(F.filter("found", lambda s: s.base & (s.kind == kind))).cast("long")

    counts = [number(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    added = F.filter("found", lambda s: s.base | s.cell.isin(accepted))
    return candidates.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(added).alias("spans"))
