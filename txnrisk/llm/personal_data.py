"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Every kind of personal data has a pattern, a check of the matched characters and
a score.  A span counts once its score reaches `REPORTED`.  A kind whose check
proves little on its own (a number in the form of a national id) starts below
that and needs a word nearby that says what the number is.

All patterns start only where a match can begin and never give characters back,
so that their time grows with the length of a text and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.lines import let

# A span is reported from this score on.
REPORTED = 0.5
# Characters on either side of a match in which context words count.
NEARBY = 40
# Places whose lengths are added one by one; whole blocks of them are added first.
BLOCK = 64
SPAN = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def _always(match: Column) -> Column:
    return match


def _when(valid: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda match: F.when(valid(match), match)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _card(match: Column) -> Column:
    return let(_digits(match), lambda d: F.length(d).between(13, 19) & F.call_function("luhn_check", d))


def _mod97(account: Column) -> Column:
    """Whether an account number without spaces leaves 1 modulo 97, its first four characters last and A read as 10."""
    turned = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(step(r, c))) == 1


def _account(match: Column) -> Column:
    """The longest part of a match, cut at a space, that is a valid account number: a word may follow the number."""
    groups = F.split(match, " ")
    parts = F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(groups, 1, n), " "))
    valid = F.filter(parts, lambda p: let(F.replace(p, F.lit(" "), F.lit("")), lambda a: F.length(a).between(15, 34) & _mod97(a)))
    return F.get(valid, F.lit(0))


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    `confirm` gives the part of a match that passes the kind's check, starting where
    the match starts, or null.  `near` is a pattern of context words, which add `gain`.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    near: str
    gain: float = 0.3


EMAIL = Kind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    _always,
    0.7,
    "mail|contact|write",
)
IP_ADDRESS = Kind(
    "ip",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    _when(lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    0.5,
    r"\bip\b|address|host|server|login",
)
PAYMENT_CARD = Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _when(_card), 0.6, "card|visa|credit|debit|payment")
PHONE = Kind(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    _when(lambda m: F.length(_digits(m)).between(9, 15)),
    0.6,
    "phone|call|mobile|tel|fax",
)
BANK_ACCOUNT = Kind(
    "iban",
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    _account,
    0.7,
    "iban|account|bank|konto|cuenta|compte",
)
LOCAL_PHONE = Kind(
    "local_phone",
    r"(?<![0-9+.(-])(?<!\+[0-9]{1,3}[\x20-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    _always,
    0.3,
    "phone|call|mobile|tel|fax",
)
NATIONAL_ID = Kind(
    "national_id",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    _when(lambda m: ~m.rlike("^(?:000|666|9..)|-00-|0000$")),
    0.3,
    r"\bssn\b|social security|national id|tax id",
)
KINDS = (EMAIL, IP_ADDRESS, PAYMENT_CARD, PHONE, BANK_ACCOUNT, LOCAL_PHONE, NATIONAL_ID)


def running_totals(values: Column) -> Column:
    """Sums of an array's values up to and including each place."""

    def total(part: Column, start: Column | None = None) -> Column:
        return F.aggregate(part, F.lit(0).cast("bigint") if start is None else start, lambda x, y: x + y)

    def within(block: Column, before: Column) -> Column:
        return F.transform(block, lambda _, i: total(F.slice(block, F.lit(1), i + 1), before))

    def blocks(all_values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_values), F.lit(BLOCK))
        return F.transform(starts, lambda start: F.slice(all_values, start, F.lit(BLOCK)))

    def add(parts: Column, sums: Column) -> Column:
        return F.flatten(F.transform(parts, lambda part, b: let(total(F.slice(sums, F.lit(1), b)), lambda x: within(part, x))))

    return let(let(values, blocks), lambda parts: let(F.transform(parts, lambda p: total(p)), lambda sums: add(parts, sums)))


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, in order; the text is split only if the pattern matches at all."""

    def scored(match: Column, before: Column, after: Column, end: Column) -> Column:
        context = F.lower(F.concat(F.right(before, F.lit(NEARBY)), F.lit(" "), F.left(after, F.lit(NEARBY))))
        start = end - F.length(match)
        return let(
            kind.confirm(match),
            lambda kept: F.when(
                kept.isNotNull(),
                F.struct(
                    F.lit(kind.name).alias("kind"),
                    start.alias("start"),
                    (start + F.length(kept)).alias("end"),
                    (F.lit(kind.score) + F.when(context.rlike(kind.near), kind.gain).otherwise(0.0)).alias("score"),
                ),
            ),
        )

    def place(found: Column) -> Column:
        def judge(rest: Column) -> Column:
            lengths = F.transform(found, lambda m, i: (F.length(m) + F.length(F.get(rest, i))).cast("bigint"))
            return let(
                running_totals(lengths),
                lambda ends: F.transform(found, lambda m, i: scored(m, F.get(rest, i), F.get(rest, i + 1), F.get(ends, i))),
            )

        spans = let(F.split(text, kind.pattern, -1), judge)
        return F.filter(spans, lambda s: s.isNotNull() & (s["score"] >= REPORTED))

    return let(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, place(found)).otherwise(F.array().cast(SPAN)),
    )


def find_personal_data(
    docs: DataFrame, text_col: str = "text", kinds: Sequence[Kind] = KINDS, out_col: str = "personal_data"
) -> DataFrame:
    """Add `out_col`, an array of (kind, start, end, score), by kind as listed in `kinds`, then by start.

    Places count code points from 0; the end is exclusive.  Each kind is looked for
    in the whole text by itself, so spans of different kinds may overlap, and spans
    of one kind never do.  A null or empty text has no spans.  All rows and other
    columns stay; a column already named `out_col` is replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return docs.withColumn(out_col, F.concat(*(_spans(text, kind) for kind in kinds)))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
