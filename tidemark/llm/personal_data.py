"""Personal data in text: spans proposed by patterns, confirmed by checks, weighed by context.

All columns are built-in functions. Patterns use possessive quantifiers, so very long tokens
and digit runs take linear time and no recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.names import unused_name

CONTEXT_CHARS = 32
LEAST_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _octets(match: Column) -> Column:
    return F.forall(F.split(match, "\\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3)
                    & (F.coalesce(F.ltrim(part, F.lit("0")).try_cast("int"), F.lit(0)) <= 255))


def _mod97(match: Column) -> Column:
    """IBAN check: country and check digits go last, letters count as 10 to 35, remainder 1."""
    plain = F.replace(match, F.lit(" "))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    values = F.transform(F.filter(F.split(turned, ""), lambda c: c != ""), lambda c: F.conv(c, 36, 10).cast("int"))
    rest = F.aggregate(values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return rest == 1


#: Countries by the length of their account numbers, which tells where a number ends and other text goes on.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items())


@dataclass(frozen=True)
class Kind:
    """One kind of span: its pattern, a literal any match needs, its check, and its score.

    ``score`` is raised by ``boost`` where one of the ``context`` words stands shortly before
    the match; a span counts from ``LEAST_SCORE`` on.
    """

    name: str
    pattern: str
    needs: str
    check: Callable[[Column], Column]
    score: float
    context: str
    boost: float = 0.3


#: In the order that breaks ties between spans with the same start.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", _octets, 0.6, "ip|host|server|address"),
    # A whole run of digits with single spaces or hyphens between them, 14 to 19 digits long.
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])", "",
         lambda m: F.call_function("luhn_check", _digits(m)), 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+",
         lambda m: F.length(_digits(m)).between(10, 15), 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", "",
         _mod97, 0.7, "iban|account|bank|konto"),
    # Long codes are personal only where the text says so: 0.3 needs a context word.
    Kind("secret", r"(?<![A-Za-z0-9])(?=[a-z]*+[0-9])[A-Za-z0-9]{16,}+", "", lambda m: F.lit(True), 0.3,
         "password|passwd|secret|token|api.?key"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _matches(text: Column, kind: Kind) -> Column:
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(F.contains(text, F.lit(kind.needs)), found) if kind.needs else found


def _score(kind: Kind, before: Column) -> Column:
    near = F.lower(F.right(before, F.lit(CONTEXT_CHARS)))
    return F.lit(kind.score) + F.when(near.rlike(kind.context), kind.boost).otherwise(0.0)


def _confirmed(kind: Kind, match: Column, before: Column) -> Column:
    """A base kind needs only its check; context can't take it away."""
    return kind.check(match) & (F.lit(True) if kind.score >= LEAST_SCORE else _score(kind, before) >= LEAST_SCORE)


def find_spans(docs: DataFrame, text_column: str = "text", kinds: tuple[Kind, ...] = KINDS,
               name: str = "pii_spans") -> DataFrame:
    """Add an array of ``start, rank, kind, end, score`` ordered by start, then kind.

    Positions count code points, end exclusive. Within a kind, spans are leftmost and don't
    overlap; spans of different kinds may. A null or empty text has no spans.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    matches = {k.name: unused_name(docs, f"_m_{k.name}") for k in kinds}
    found = docs.select("*", *[_matches(text, k).alias(matches[k.name]) for k in kinds])
    spans = []
    for rank, kind in enumerate(kinds):
        match = F.col(matches[kind.name])
        gaps = F.split(text, kind.pattern, -1)
        # Match k starts after k + 1 gaps and k matches.
        starts = F.aggregate(
            F.zip_with(F.slice(gaps, 1, F.size(match)), match, lambda g, m: F.struct(F.length(g).alias("g"), F.length(m).alias("m"))),
            F.struct(F.array().cast("array<int>").alias("at"), F.lit(0).alias("end")),
            lambda acc, x: F.struct(F.concat(acc["at"], F.array(acc["end"] + x["g"])).alias("at"),
                                    (acc["end"] + x["g"] + x["m"]).alias("end")))["at"]
        rows = F.arrays_zip(starts.alias("start"), F.slice(gaps, 1, F.size(match)).alias("gap"), match.alias("match"))
        kept = F.filter(rows, lambda r: _confirmed(kind, r["match"], r["gap"]))
        spans.append(F.when(F.size(match) > 0, F.transform(kept, lambda r: F.struct(
            r["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
            (r["start"] + F.length(r["match"])).alias("end"), _score(kind, r["gap"]).alias("score")))))
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,score:double>>")
    together = F.array_sort(F.concat(*[F.coalesce(s, empty) for s in spans]))
    return found.withColumn(name, together).drop(*matches.values())


def redact(docs: DataFrame, text_column: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replace each confirmed match in the text by its kind in brackets, such as ``[EMAIL]``.

    Kinds are replaced one after the other, each in the text the earlier ones left. Null texts
    stay null and all other columns are unchanged.
    """
    columns, found = docs.columns, unused_name(docs, "_match")
    for kind in kinds:
        text, match = F.col(text_column), F.col(found)
        gaps = F.split(text, kind.pattern, -1)
        tag = F.lit(f"[{kind.name.upper()}]")
        pieces = F.zip_with(gaps, match, lambda g, m: F.concat(
            g, F.when(m.isNull(), "").when(_confirmed(kind, m, g), tag).otherwise(m)))
        docs = (docs.withColumn(found, _matches(text, kind))
                .withColumn(text_column, F.when(F.size(match) > 0, F.array_join(pieces, "")).otherwise(text)).select(*columns))
    return docs


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
