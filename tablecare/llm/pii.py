"""Find personal data: patterns propose spans, checksums confirm them, context words adjust their scores.

All spans are code-point offsets, the end excluded.  Patterns use possessive
repeats and start only where a run of characters does, so a very long run of
digits or letters costs no more than its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
MIN_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _ip_parts_fit(value: Column) -> Column:
    def fits(part: Column) -> Column:
        plain = F.regexp_replace(part, "^0+(?=.)", "")
        return F.when(F.length(plain) <= 3, plain.cast("int") <= 255).otherwise(False)
    return F.forall(F.split(value, r"\."), fits)


def _card_number(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits)).otherwise(False)


def _iban_mod_97(value: Column) -> Column:
    """Country and check digits go last, letters count 10 to 35, and the number leaves 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    rest = F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), lambda acc, c: (
        acc * F.when(c.rlike("[0-9]"), 10).otherwise(100) + F.conv(c, 36, 10).cast("int")) % 97)
    return rest == 1


# Characters of an account number by country, the country and check digits included.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN_PATTERN = "(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:%s)(?![A-Za-z0-9])" % "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``base`` kinds are reported whatever their score.

    ``needs`` is a short pattern without which a text cannot hold a match; it
    spares most texts the full search.
    """

    name: str
    needs: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    base: bool = True


KINDS = [
    Kind("email", r"@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip_parts_fit, 0.6, "ip|host|server|address"),
    Kind("card", r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?+[0-9])++", _card_number, 0.7, "card|credit|debit|visa|pay"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(8, 15), 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", r"[A-Z][0-9]{2}", IBAN_PATTERN, _iban_mod_97, 0.7, "iban|account|bank|transfer", False),
    Kind("ssn", r"[0-9]-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"),
         0.3, "ssn|social security", False),
]


def _running_sum(values: Column) -> Column:
    """Sums up to each element, by doubling: each pass adds the element twice as far back as the last."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int"))
    return F.aggregate(passes, values, lambda sums, k: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.pow(F.lit(2), k).cast("int")), F.lit(0))))


def _lengths(hits: str, gaps: str) -> Column:
    """The length of each match together with the text before it, back to the last match."""
    return F.transform(hits, lambda v, i: F.char_length(v) + F.char_length(F.get(gaps, i)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``, an ``array<struct<kind, start, end, score, base>>`` by kind, then start.

    Matches of a kind are the leftmost that do not overlap; one that fails its
    check is dropped and not searched again.  A context word shortly before a
    match adds 0.25 to its score.  Kinds beyond the base ones need 0.5.  A
    null text counts as empty and has none.
    """
    out, text = docs, F.coalesce("text", F.lit(""))
    for k in KINDS:
        hits, gaps, ends = f"_{k.name}", f"_{k.name}_gaps", f"_{k.name}_ends"
        matches = F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))
        out = out.withColumn(hits, F.when(text.rlike(k.needs), matches).otherwise(F.array().cast("array<string>")))
        out = out.withColumn(gaps, F.when(F.size(hits) > 0, F.split(text, k.pattern, -1)))
        out = out.withColumn(ends, F.when(F.size(hits) > 0, _lengths(hits, gaps)))
        out = out.withColumn(ends, F.when(F.size(hits) > 0, _running_sum(F.col(ends))))

    def spans(k: Kind) -> Column:
        def span(value: Column, i: Column) -> Column:
            end = F.get(f"_{k.name}_ends", i)
            near = F.right(F.get(f"_{k.name}_gaps", i), F.lit(CONTEXT_CHARS)).rlike(rf"(?i)\b(?:{k.context})")
            return F.struct(F.lit(k.name).alias("kind"), (end - F.char_length(value)).alias("start"), end.alias("end"),
                            (F.lit(k.score) + F.when(near, 0.25).otherwise(0.0)).alias("score"), F.lit(k.base).alias("base"),
                            k.confirmed(value).alias("confirmed"))
        return F.filter(F.transform(f"_{k.name}", span), lambda s: s["confirmed"] & (s["base"] | (s["score"] >= MIN_SCORE)))

    found = F.transform(F.concat(*map(spans, KINDS)), lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "score", "base")]))
    return out.select(*docs.columns, found.alias("found"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of those spans and the list of all."""
    found = find_personal_data(docs.select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(k.name) for k in KINDS if k.base]
    return found.select("doc_id", *counts, F.sha2(span_list(F.filter("found", lambda s: s["base"])), 256).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"))
