"""Personal data in texts, found with Spark's own functions only.

Regular expressions propose spans. Validators confirm them where a kind has
one: Luhn for payment cards, mod-97 for bank accounts (IBAN), value ranges for
addresses and counts of digits. Words shortly before a span then raise or lower its score.

Spans of the four base kinds (email, ip, card, phone) are reported whenever
their validator confirms them. The other kinds are patterns that plain numbers
can match too, so they need support from their context to be reported.

Positions count code points from 0; the end is exclusive. The patterns use
possessive repetition and start only where a run of characters starts, so that
they take linear time on long runs as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.llm.tables import unused_name


@dataclass(frozen=True)
class Kind:
    """What to search, how sure a confirmed match is, and the words before it that speak for it."""

    name: str
    pattern: str
    score: float
    context: str
    # A text without a match of this short pattern cannot hold the kind.
    hint: str


BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9, r"(?i)\b(?:e-?mail|contact|write|kontakt|correo|courriel)\b", "@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
        0.7, r"(?i)\b(?:ip|host|server|address|login|adresse)\b", r"[0-9]\.[0-9]",
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8, r"(?i)\b(?:card|visa|credit|payment|karte|carte|tarjeta)\b", "[0-9][ -]?[0-9]",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7, r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|t[eé]l[eé]phone|tel[eé]fono)\b", r"\+[0-9]",
    ),
)

# Characters of a bank account number (IBAN) by country.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC",
}
_ACCOUNTS = "|".join(
    f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in _ACCOUNT_LENGTHS.items()
)

CONTEXT_KINDS = (
    Kind(
        "iban",
        f"(?<![A-Za-z0-9])(?:{_ACCOUNTS})(?![A-Za-z0-9])",
        0.6, r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b", "[A-Z]{2}[0-9]{2}",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3, r"(?i)\b(?:ssn|social security|tax id)\b", "[0-9]-[0-9]{2}-[0-9]",
    ),
)

KINDS = BASE_KINDS + CONTEXT_KINDS
REPORTED_FROM = 0.5
_CONTEXT_CHARS = 40
# Folds that append to an array copy it each time, so they only run over this many items.
_CHUNK = 256
# Words that show a number to be an example, a version or an order number.
_AGAINST = r"(?i)\b(?:example|version|order|invoice|isbn|sku)\b"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(F.reverse(digits), k, F.lit(1)).cast("int")
        double = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(k % 2 == 0, double).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number passes the mod-97 check: country and check digits moved last, A = 10 to Z = 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, "(?<=.)(?=.)"), F.lit(0), add) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"))
    if kind == "card":
        digits = _digits(value)
        # The check only sees numbers of a card's length.
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return mod97(value)
    return F.lit(True)


def _chunks(items: Column) -> Column:
    """An array in pieces of ``_CHUNK`` items; none of an empty one."""

    def cut(items: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_CHUNK)), lambda k: k <= F.size(items))
        return F.transform(starts, lambda k: F.slice(items, k, F.lit(_CHUNK)))

    # As the only element of an array, the items are computed once for all chunks.
    return F.get(F.transform(F.array(items), cut), F.lit(0))


def _matches(text: Column, kind: Kind) -> Column:
    """All confirmed matches, leftmost first, as structs (start, end, near).

    The pieces between the matches give the positions: their lengths are added
    up within each chunk of matches, and then from chunk to chunk. ``near`` is the
    text between the match before and this one, its last characters only.
    """
    parts = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value")
    )
    none = F.array().cast("array<struct<start:long,end:long,near:string>>")
    zero = F.lit(0).cast("long")

    def match(start: Column, end: Column, near: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), near.alias("near"))

    def step(state: Column, part: Column) -> Column:
        begin = state["size"] + F.length(part["before"])
        end = begin + F.coalesce(F.length(part["value"]), F.lit(0))
        found = F.array(match(begin, end, F.right(part["before"], F.lit(_CONTEXT_CHARS))))
        return F.struct(
            end.alias("size"),
            F.when(_confirmed(kind.name, part["value"]) & part["value"].isNotNull(), F.concat(state["found"], found))
            .otherwise(state["found"])
            .alias("found"),
        )

    in_chunks = F.transform(_chunks(parts), lambda chunk: F.aggregate(chunk, F.struct(zero.alias("size"), none.alias("found")), step))

    def place(state: Column, chunk: Column) -> Column:
        moved = F.transform(chunk["found"], lambda m: match(m["start"] + state["size"], m["end"] + state["size"], m["near"]))
        return F.struct((state["size"] + chunk["size"]).alias("size"), F.concat(state["found"], F.array(moved)).alias("found"))

    start = F.struct(zero.alias("size"), F.array(none).alias("found"))
    return F.when(text.rlike(kind.hint), F.aggregate(in_chunks, start, place, lambda state: F.flatten(state["found"]))).otherwise(none)


def _scored(matches: Column, kind: Kind) -> Column:
    """Matches as structs (kind, start, end, score)."""

    def score(match: Column) -> Column:
        support = F.when(match["near"].rlike(kind.context), 0.3).otherwise(0.0)
        doubt = F.when(match["near"].rlike(_AGAINST), 0.3).otherwise(0.0)
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(kind.score) + support - doubt))

    return F.transform(
        matches,
        lambda m: F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), score(m).alias("score")),
    )


def find(docs: DataFrame, text_col: str = "text", into: str = "pii") -> DataFrame:
    """``docs`` with a column ``into``: array of structs (kind, start, end, score), by kind and then by start.

    A NULL or empty text has no spans. Kinds are searched independently, so
    spans of different kinds can overlap. An existing column ``into`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = {k.name: unused_name(docs, f"_{into}_{k.name}") for k in KINDS}
    out = docs.withColumns({names[k.name]: _matches(text, k) for k in KINDS})
    by_kind = []
    for kind in KINDS:
        found = _scored(F.col(names[kind.name]), kind)
        if kind in CONTEXT_KINDS:
            found = F.filter(found, lambda s: s["score"] >= REPORTED_FROM)
        by_kind.append(found)
    return out.withColumn(into, F.concat(*by_kind)).drop(*names.values())


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the kind of the first one. A
    NULL text stays NULL.
    """
    spans = unused_name(docs, "_spans")
    found = find(docs, text_col, spans)
    ordered = F.array_sort(F.transform(F.col(spans), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    text, zero = F.col(text_col), F.lit(0).cast("long")

    def between(whole: Column, start: Column, end: Column) -> Column:
        return F.substr(whole, (start + 1).cast("int"), (end - start).cast("int"))

    def state_of(at: Column, parts: Column) -> Column:
        return F.struct(at.alias("at"), parts.alias("parts"))

    def replaced(chunk: Column, begin: Column, piece: Column) -> Column:
        """The piece of the text from ``begin`` to the chunk's last end, with marks for its spans."""

        def step(state: Column, span: Column) -> Column:
            fresh = span["start"] >= state["at"]
            mark = F.concat(F.lit("<"), span["kind"], F.lit(">"))
            more = F.concat(state["parts"], F.array(between(piece, state["at"] - begin, span["start"] - begin), mark))
            return state_of(F.greatest(state["at"], span["end"]), F.when(fresh, more).otherwise(state["parts"]))

        return F.aggregate(chunk, state_of(begin, F.array().cast("array<string>")), step, lambda s: F.array_join(s["parts"], ""))

    def add(state: Column, chunk: Column) -> Column:
        end = F.greatest(state["at"], F.array_max(F.transform(chunk, lambda s: s["end"])))
        piece = between(text, state["at"], end)
        # As the only element of an array, the piece is cut out once for all spans.
        clean = F.transform(F.array(piece), lambda p: replaced(chunk, state["at"], p))
        return state_of(end, F.concat(state["parts"], clean))

    clean = F.aggregate(
        _chunks(ordered),
        state_of(zero, F.array().cast("array<string>")),
        add,
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(text, (state["at"] + 1).cast("int"))),
    )
    return found.withColumn(text_col, F.when(F.size(spans) > 0, clean).otherwise(text)).drop(spans)
