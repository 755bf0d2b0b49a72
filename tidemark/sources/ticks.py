"""The live tick topic: parse payloads, quarantine bad messages, drop copies.

A message carries a UTF-8 JSON payload.  Parsing uses Spark's VARIANT type
(``try_parse_json``), so a truncated or junk payload becomes NULL instead of
failing the job, and each field's JSON type can be checked: a close sent as
a string is not a number.  Everything stays in the JVM and works the same
on a batch DataFrame and on a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import TICK_FIELDS_NUMERIC

# JSON numbers parse to these variant types; everything else is not a number.
_NUMBER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]
_TEXT_FIELDS = ["ticker", "date", "ingested_at", "fetched_at"]
# Taken out of the parsed payload one by one: many jobs read only these, and a volume may
# have more digits than a double holds.  A reader that knows their type takes all others at
# once, which is cheaper than as many type checks.
_SINGLE = ["open", "close", "volume"]
_TOGETHER = [n for n in TICK_FIELDS_NUMERIC if n not in _SINGLE]
# A parsed payload is a JSON object exactly when its first non-blank
# character is an opening brace (JSON white space: space, tab, CR, LF).
_OBJECT_START = r"^[ \t\r\n]*\{"


def _kind(name: str) -> Column:
    """The variant type name of one extracted field (NULL when absent)."""
    return F.expr(f"schema_of_variant(_f_{name})")


def _number(name: str, to: str = "double") -> Column:
    """The field as a number, NULL when absent, null or not a JSON number."""
    kind = _kind(name)
    is_number = kind.isin(_NUMBER_TYPES) | kind.startswith("DECIMAL")
    return F.when(is_number, F.expr(f"try_variant_get(_f_{name}, '$', '{to}')"))


def _text(name: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(_kind(name) == "STRING", F.expr(f"try_variant_get(_f_{name}, '$', 'string')"))


def parse_ticks(messages: DataFrame, as_sent: tuple[str, ...] = ()) -> DataFrame:
    """Parse every message; adds the payload fields and ``reason``, and the fields
    ``as_sent`` once more as variants named ``sent_<field>``.

    ``reason`` is NULL for a valid message, else one of ``unparsable``,
    ``not_object``, ``no_ticker``, ``bad_date``, ``bad_close`` and
    ``bad_ingested_at``.  A valid message has a JSON object payload with a
    non-empty string ticker, a ``YYYY-MM-DD`` date, a numeric close and an
    ``ingested_at`` timestamp text.  The ticker is upper-cased and trimmed.
    Absent numeric fields are NULL; absent or null headlines are ``[]``.

    The payload is parsed once as a variant, and fields are taken out of it as
    small variants of their own; only those are type-checked, so the cost per
    message does not grow with long headline lists.  A second pass reads the
    other numbers, in jobs that use them.
    """
    names = _TEXT_FIELDS + _SINGLE + [n for n in as_sent if n not in _TEXT_FIELDS + _SINGLE]
    # Spark moves filters on plain columns down to the payload and parses it there again
    # for every field they name.  It moves none past a generator, so the parsed payload
    # and the reason, which names most fields, come out of one each.
    v = messages.select("*", F.explode(F.array(F.expr("try_parse_json(payload)"))).alias("_v"))
    together = F.from_json("payload", ", ".join(f"{n} double" for n in _TOGETHER),
                           {"allowNonNumericNumbers": "false"})
    v = v.select("*", together.alias("_d"),
                 *[F.expr(f"variant_get(_v, '$.{n}')").alias(f"_f_{n}") for n in names])
    ticker_raw = _text("ticker")
    date_txt = _text("date")
    ingested_txt = _text("ingested_at")
    texts = v.select("*", ticker_raw.alias("_t_ticker"), date_txt.alias("_t_date"),
                     ingested_txt.alias("_t_ingested_at"),
                     _text("fetched_at").alias("_t_fetched_at"))
    fields = {
        "ticker": F.upper(F.trim(F.col("_t_ticker"))),
        "date": F.when(F.col("_t_date").rlike(r"^\d{4}-\d{2}-\d{2}$"),
                       F.try_to_date(F.col("_t_date"), "yyyy-MM-dd")),
        "ingested_at": F.try_to_timestamp(F.col("_t_ingested_at")),
        "fetched_at": F.try_to_timestamp(F.col("_t_fetched_at")),
    }
    for name in TICK_FIELDS_NUMERIC:
        # Adding zero turns a negative zero into zero.
        fields[name] = (F.col(f"_d.{name}") + F.lit(0.0) if name in _TOGETHER
                        else _number(name, "bigint" if name == "volume" else "double"))
    headlines = F.expr("try_variant_get(_v, '$.headlines', 'array<string>')")
    fields["headlines"] = F.coalesce(headlines, F.array().cast("array<string>"))
    typed = texts.select("*", *[c.alias(f"_p_{n}") for n, c in fields.items()])
    is_obj = F.col("payload").rlike(_OBJECT_START)
    reason = (F.when(F.col("_v").isNull(), "unparsable")
              .when(~is_obj, "not_object")
              .when(F.coalesce(F.length(F.trim(F.col("_t_ticker"))), F.lit(0)) == 0,
                    "no_ticker")
              .when(F.col("_p_date").isNull(), "bad_date")
              .when(F.col("_p_close").isNull(), "bad_close")
              .when(F.col("_p_ingested_at").isNull(), "bad_ingested_at"))
    keep = [c for c in messages.columns if c not in fields]
    judged = typed.select("*", F.explode(F.array(reason)).alias("reason"))
    return judged.select(*keep, "reason", *[F.col(f"_p_{n}").alias(n) for n in fields],
                         *[F.col(f"_f_{n}").alias(f"sent_{n}") for n in as_sent])


TICK_COLUMNS = ["msg_offset", "ticker", "date", "close", "volume", "ingested_at",
                "headlines"]


def tick_rejects(messages: DataFrame) -> DataFrame:
    """Messages that fail validation: ``msg_offset, reason, payload``."""
    return (parse_ticks(messages).filter(F.col("reason").isNotNull())
            .select("msg_offset", "reason", "payload"))


def valid_ticks(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid messages with re-deliveries removed (batch form).

    A re-delivery repeats the payload text of an earlier (smaller offset)
    valid message.  All parsed fields are functions of the payload, so the
    de-duplication is a hash aggregate on the payload that keeps the
    smallest offset; copies collapse map-side before the shuffle.
    """
    first = (messages.groupBy("payload")
             .agg(F.min("msg_offset").alias("msg_offset")))
    parsed = parse_ticks(first).filter(F.col("reason").isNull())
    cols = columns or (TICK_COLUMNS + [c for c in TICK_FIELDS_NUMERIC
                                       if c not in TICK_COLUMNS] + ["fetched_at"])
    return parsed.select(*cols)
