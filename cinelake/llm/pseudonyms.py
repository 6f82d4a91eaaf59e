"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, IP addresses, dates and
the names in e-mail addresses are replaced by others of the same format.  The
replacement is a keyed permutation (a Feistel network over the value's own
digits), so equal values get equal pseudonyms in every document, different
values stay different, and only the key's owner can undo it.  A pseudonym
passes the checks of its format: card numbers keep a valid check digit, dates
exist, phone numbers can be dialled.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.tables import read_table

#: Session setting that holds the secret key; Spark hides settings with such names in its logs.
KEY_CONF = "cinelake.pseudonym.secret"

_EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])"
_DATE = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}(?:/[0-9]{2}/|\.[0-9]{2}\.)[0-9]{4})(?!\w)"
_SOCIAL = r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?!\w)"
_PHONE = r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)"
#: Groups of digits, 13 or more in all, up to the next value of another form; cards are looked for among the groups.
_DIGITS = (
    r"(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?!\w)"
    rf"(?:(?:-| (?!{_EMAIL}|{_ADDRESS}|{_DATE}|{_SOCIAL}|{_PHONE}))[0-9]++(?!\w))*+"
)
#: Anything that may be a value; the forms are told apart, and checked, afterwards.
CANDIDATE = (
    rf"(?<![A-Za-z0-9]){_EMAIL}|(?<![\w.%+-])(?:{_ADDRESS}|{_DATE}|{_SOCIAL})|(?<!\w)(?<![0-9][.-]){_PHONE}|(?<![\w.%+-]){_DIGITS}"
)
#: The ways to write a card number, by the lengths of its groups of digits.
_CARD_GROUPS = "|".join(
    "[ -]".join(f"[0-9]{{{size}}}" for size in sizes.split())
    for sizes in ("13,19", "4 4 4 4", "4 4 4 4 1,3", "4 6 4,5", "4 4 5", "4 3 3 3", "6 7,13", "8 8")
)

_ROUNDS = 10


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    Columns: ``doc_id``, ``text`` and ``replaced``, the number of values that
    were replaced.  The key comes from the setting ``cinelake.pseudonym.secret``.
    """
    docs = read_table(spark, source_dir, "documents")
    return pseudonymise(docs, secret_key(spark)).select("doc_id", "text", "replaced")


def secret_key(spark: SparkSession) -> str:
    """The session's key, or a fresh one: then values link within this run only."""
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(16)


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text_column`` and their number in ``replaced``.

    Values that fail the check of their format (a card number's check digit, a
    date that does not exist) are no such values and stay.  A null text stays
    null with 0 replaced; all other columns and rows stay as they are.
    """
    # The key comes as a row of data, not as a literal, so that plans and event logs do not show it.
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string").scalar()
    docs, key = docs.withColumn("_key", secret), F.col("_key")
    text = F.col(text_column)
    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    between = F.split(text, CANDIDATE, -1)
    values = F.when(text.rlike(CANDIDATE), F.transform(found, lambda v: F.transform(
        _pieces(v), lambda piece: F.struct(piece.alias("old"), _pseudonym(piece, key).alias("new"))
    )))
    marked = docs.withColumn("_values", values)
    parts = F.concat(F.array(F.get(between, F.lit(0))), F.zip_with("_values", F.slice(between, 2, F.size("_values")), lambda v, rest: F.concat(F.array_join(v["new"], ""), rest)))
    changed = F.size(F.filter(F.flatten("_values"), lambda v: v["old"] != v["new"]))
    return marked.withColumns({
        text_column: F.when(F.col("_values").isNull(), text).otherwise(F.array_join(parts, "")),
        "replaced": F.when(F.col("_values").isNull(), 0).otherwise(changed),
    }).drop("_values", "_key")


def _pieces(value: Column) -> Column:
    """A candidate cut into the card numbers in it and what is between them; other candidates stay whole.

    A number next to a card can look like a part of it.  So a card is a run of
    whole groups in one of the usual ways, with a valid check digit.  Of two
    that overlap, the first stands, unless only the other begins like a card.
    """

    def cut(groups: Column) -> Column:
        text = lambda start, count: F.array_join(F.slice(groups, start + 1, count), "")

        def cards_from(_: Column, start: Column) -> Column:
            counts = F.sequence(F.lit(1), F.least(F.lit(5), F.size(groups) - start))
            found = F.filter(counts, lambda n: _let(text(start, n), lambda t: t.rlike(f"^(?:{_CARD_GROUPS})[ -]?$") & _is_card(F.regexp_replace(t, "[^0-9]", ""))))
            return F.transform(found, lambda n: F.struct(
                start.alias("start"), (start + n).alias("end"), text(start, n).rlike("^[3-6]").alias("issued")
            ))

        def choose(kept: Column, card: Column) -> Column:
            last = F.get(kept, F.size(kept) - 1)
            return (
                F.when((F.size(kept) == 0) | (last["end"] <= card["start"]), F.array_append(kept, card))
                .when(card["issued"] & ~last["issued"], F.array_append(F.slice(kept, F.lit(1), F.size(kept) - 1), card))
                .otherwise(kept)
            )

        none = F.array().cast("array<struct<start:int,end:int,issued:boolean>>")
        chosen = F.aggregate(F.flatten(F.transform(groups, cards_from)), none, choose)

        def split(cards: Column) -> Column:
            before = lambda i: F.when(i > 0, F.get(cards, i - 1)["end"]).otherwise(0)
            pairs = F.transform(cards, lambda card, i: F.array(
                text(before(i), card["start"] - before(i)), text(card["start"], card["end"] - card["start"])
            ))
            done = before(F.size(cards))
            return F.concat(F.flatten(pairs), F.array(text(done, F.size(groups) - done)))

        return _let(chosen, split)

    only_digits = value.rlike("^[0-9 -]{13,}$")
    return F.when(only_digits, _let(F.regexp_extract_all(value, F.lit("[0-9]+[ -]?"), F.lit(0)), cut)).otherwise(F.array(value))


def _pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one candidate, or the candidate if it is not what it looks like."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.rlike(f"^{_ADDRESS}$"), _address(value, key))
        .when(value.rlike(f"^{_DATE}$"), _let(_day(value), lambda day: F.when(day.isNull(), value).otherwise(_date(value, day, key))))
        .when(value.rlike(f"^{_SOCIAL}$"), _social(value, digits, key))
        .when(value.rlike(f"^{_PHONE}$"), _phone(value, digits, key))
        .when(_is_card(digits), _card(value, digits, key))
        .otherwise(value)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _permuted(values: Column, sizes: Column, kind: str, key: Column) -> Column:
    """A keyed permutation of all arrays whose i-th number is below the i-th of ``sizes``.

    In each round, every other number moves on by an amount that depends on
    the key and on the numbers between, which stay; so each round can be undone.
    """

    def turn(state: Column, count: Column) -> Column:
        moves = lambda i: F.pmod(i + count, F.lit(2)) == 0
        still = F.array_join(F.transform(state, lambda x, i: F.when(moves(i), "").otherwise(x.cast("string"))), ",")

        def moved(x: Column, i: Column, fixed: Column) -> Column:
            draw = F.sha2(F.concat_ws("|", key, F.lit(kind), count.cast("string"), i.cast("string"), fixed), 256)
            step = F.conv(F.substring(draw, 1, 14), 16, 10).cast("bigint")
            return F.when(moves(i), F.pmod(x + step, F.get(sizes, i))).otherwise(x)

        return _let(still, lambda fixed: F.transform(state, lambda x, i: moved(x, i, fixed)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), values, turn)


def _numbers(texts: Column) -> Column:
    return F.transform(texts, lambda t: t.cast("bigint"))


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _long_array(*values: int) -> Column:
    return F.array(*(F.lit(v).cast("bigint") for v in values))


def _refilled(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced, in order, by ``digits``."""
    place = lambda i: F.length(F.regexp_replace(F.substring(layout, F.lit(1), i + 1), "[^0-9]", ""))
    fill = lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, place(i), F.lit(1))).otherwise(c)
    return F.array_join(F.transform(_characters(layout), fill), "")


def _luhn(digits: Column) -> Column:
    """Luhn sum modulo 10; 0 for a valid number."""

    def part(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + place % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    parts = F.transform(_characters(F.reverse(digits)), part)
    return F.aggregate(parts, F.lit(0), lambda total, x: total + x) % 10


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & (_luhn(digits) == 0)


def _card(value: Column, digits: Column, key: Column) -> Column:
    """Keeps the first digit (the kind of card) and sets the check digit anew."""
    inner = _numbers(_characters(F.substring(digits, F.lit(2), F.length(digits) - 2)))
    moved = F.array_join(_permuted(inner, F.transform(inner, lambda _: F.lit(10).cast("bigint")), "card", key).cast("array<string>"), "")
    body = F.concat(F.substring(digits, 1, 1), moved)
    checked = _let(body, lambda b: F.concat(b, ((10 - _luhn(F.concat(b, F.lit("0")))) % 10).cast("string")))
    return _let(checked, lambda new: _refilled(value, new))


def _phone(value: Column, digits: Column, key: Column) -> Column:
    """Keeps a country code; area and exchange codes that begin with 2 to 9 go on doing so."""
    lead = F.substring(digits, F.lit(1), F.length(digits) - 10)
    plain = _numbers(_characters(F.substring(digits, -10, 10)))
    starts = lambda i: (i == 0) | (i == 3)
    offsets = F.transform(plain, lambda x, i: F.when(starts(i) & (x > 1), 2).otherwise(0))
    sizes = F.transform(plain, lambda x, i: F.when(~starts(i), 10).when(x > 1, 8).otherwise(2).cast("bigint"))
    moved = _permuted(F.zip_with(plain, offsets, lambda x, low: x - low), sizes, "phone", key)
    body = F.array_join(F.zip_with(moved, offsets, lambda x, low: (x + low).cast("string")), "")
    return _let(F.concat(lead, body), lambda new: _refilled(value, new))


def _social(value: Column, digits: Column, key: Column) -> Column:
    """Area 001 to 899 but 666, group 01 to 99, serial 0001 to 9999; others are not in use and stay."""
    area, group, serial = (F.substring(digits, a, n).cast("bigint") for a, n in ((1, 3), (4, 2), (6, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    inner = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)
    moved = _permuted(inner, _long_array(898, 99, 9999), "social", key)

    def written(new: Column) -> Column:
        code = F.get(new, F.lit(0)) + 1
        code = code + F.when(code >= 666, 1).otherwise(0)
        return F.format_string("%03d-%02d-%04d", code, F.get(new, F.lit(1)) + 1, F.get(new, F.lit(2)) + 1)

    return F.when(valid, _let(moved, written)).otherwise(value)


def _address(value: Column, key: Column) -> Column:
    """IPv4 addresses; those of hosts (1.x to 223.x) stay such, and the others (0.x, 224.x and up) change among themselves."""
    inner = _numbers(F.split(value, r"\."))
    host = F.get(inner, F.lit(0)).between(1, 223)
    valid = F.forall(inner, lambda x: x < 256)
    # The other first numbers, 0 and 224 to 255, count as 0 to 32.
    shifted = F.transform(inner, lambda x, i: F.when(i > 0, x).when(host, x - 1).when(x > 0, x - 223).otherwise(x))
    moved = _permuted(shifted, F.when(host, _long_array(223, 256, 256, 256)).otherwise(_long_array(33, 256, 256, 256)), "address", key)
    first = lambda x: F.when(host, x + 1).when(x > 0, x + 223).otherwise(x)
    written = F.array_join(F.transform(moved, lambda x, i: F.when(i == 0, first(x)).otherwise(x).cast("string")), ".")
    return F.when(valid, written).otherwise(value)


def _email(value: Column, key: Column) -> Column:
    """Moves letters and digits of the name among their own kind; marks and the domain stay."""
    name = _characters(F.substring_index(value, "@", 1))
    low = lambda c: F.when(c.rlike("[a-z]"), 97).when(c.rlike("[A-Z]"), 65).when(c.rlike("[0-9]"), 48).otherwise(F.ascii(c))
    size = lambda c: F.when(c.rlike("[A-Za-z]"), 26).when(c.rlike("[0-9]"), 10).otherwise(1).cast("bigint")
    inner = F.transform(name, lambda c: (F.ascii(c) - low(c)).cast("bigint"))
    moved = _permuted(inner, F.transform(name, size), "email", key)
    written = F.array_join(F.zip_with(moved, name, lambda x, c: F.char(x + low(c))), "")
    return F.concat(written, F.lit("@"), F.substring_index(value, "@", -1))


def _day(value: Column) -> Column:
    """The day that a date names; null if there is none between 1900 and 2099."""
    day = F.coalesce(*(F.try_to_date(F.translate(value, "/.", "--"), form) for form in ("yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy")))
    return F.when(F.year(day).between(1900, 2099), day)


def _date(value: Column, day: Column, key: Column) -> Column:
    """A day of the same century, written in the same way.

    Days up to the 12th and later ones move among themselves.  So a date with
    the month first, which only a later day gives away, goes on doing so.
    """
    recent = F.year(day) >= 2000
    start = F.when(recent, F.lit("2000-01-01")).otherwise(F.lit("1900-01-01")).cast("date")
    month = ((F.year(day) % 100) * 12 + F.month(day) - 1).cast("bigint")
    number = F.dayofmonth(day).cast("bigint") - 1
    early = _let(
        _permuted(F.array(F.floor(month / 12), month % 12, number), _long_array(100, 12, 12), "early date", key),
        lambda x: F.date_add(F.add_months(start, (F.get(x, F.lit(0)) * 12 + F.get(x, F.lit(1))).cast("int")), F.get(x, F.lit(2)).cast("int")),
    )
    # The later days of a century are 22124 (4 x 5531) or, from 2000 on, 22125 (125 x 177).
    size = F.when(recent, 177).otherwise(5531).cast("bigint")
    before = lambda months: F.date_diff(F.add_months(start, months), start) - months * 12
    place = before(month.cast("int")) + number - 12

    def later_day(place: Column) -> Column:
        about = F.floor(place * 1200 / 22125).cast("int")
        months = F.array_max(F.filter(F.sequence(F.greatest(about - 1, F.lit(0)), F.least(about + 1, F.lit(1199))), lambda m: before(m) <= place))
        return _let(months, lambda m: F.date_add(F.add_months(start, m), (place - before(m)).cast("int") + 12))

    late = _let(
        _permuted(F.array(F.floor(place / size), place % size), F.array(F.when(recent, 125).otherwise(4).cast("bigint"), size), "late date", key),
        lambda x: _let(F.get(x, F.lit(0)) * size + F.get(x, F.lit(1)), later_day),
    )
    month_first = F.try_to_date(F.translate(value, "/.", "--"), "dd-MM-yyyy").isNull()
    form = lambda new: (
        F.when(value.rlike("^[0-9]{4}"), F.date_format(new, "yyyyMMdd"))
        .when(month_first, F.date_format(new, "MMddyyyy"))
        .otherwise(F.date_format(new, "ddMMyyyy"))
    )
    return _let(F.when(F.dayofmonth(day) <= 12, early).otherwise(late), lambda new: _refilled(value, form(new)))
