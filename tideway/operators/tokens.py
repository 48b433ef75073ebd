"""Tokenize the fields of delimited records, and list what the vault must know first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.fields import NULL_MARKER, field, join_fields, quote_field, split_quoted
from tideway.functions.tokens import token


def tokenized_line(fields: Column, domains: dict[int, str], key: str) -> Column:
    """Fields rejoined with commas, those at the positions of ``domains`` (from 1) as tokens.

    ``\\N`` stays ``\\N``, missing fields stay missing, empty texts are tokenized.
    Fields holding a comma or quote are quoted.
    """

    def replaced(f: Column, at: Column) -> Column:
        out = f
        for position, domain in domains.items():
            out = F.when((at == position - 1) & (f != NULL_MARKER), token(f, domain, key)).otherwise(out)
        return quote_field(out, ",")

    return join_fields(F.transform(fields, replaced), ",")


def token_pairs(fields: Column, domains: dict[int, str], key: str) -> Column:
    """The ``domain, token, value`` of each tokenized field, as an array without missing fields."""
    pairs = []
    for position, domain in domains.items():
        value = F.nullif(field(fields, position), F.lit(NULL_MARKER))
        pairs.append(F.struct(F.lit(domain).alias("domain"), token(value, domain, key).alias("token"), value.alias("value")))
    return F.filter(F.array(*pairs), lambda p: p["value"].isNotNull())


def unseen_pairs(pairs: DataFrame, vault: DataFrame) -> DataFrame:
    """Distinct ``domain, token, value`` rows whose token the vault lacks.

    The vault is first cut down to the tokens of ``pairs``. Where these are few,
    Spark sends them to the vault's files, and the vault itself isn't moved.
    """
    new, key = pairs.select("domain", "token", "value").distinct(), ["domain", "token"]
    known = vault.select(*key).join(new.select(*key), key, "left_semi").distinct()
    return new.join(known, key, "left_anti")


def renamed_tokens(vault: DataFrame, key: str) -> DataFrame:
    """``domain, token, renamed`` for each token of the vault: its value's token under another key."""
    values = vault.groupBy("domain", "token").agg(F.min("value").alias("value"))
    return values.select("domain", "token", token(F.col("value"), F.col("domain"), key).alias("renamed"))


def tokens_of(lines: DataFrame, domains: dict[int, str], record: list[str]) -> DataFrame:
    """The tokens in published lines (``value``): ``record`` columns, ``position, domain, token``."""
    fields = split_quoted(F.col("value")).getField("fields")
    named = [F.struct(F.lit(p).alias("position"), F.lit(d).alias("domain"), field(fields, p).alias("token")) for p, d in domains.items()]
    held = lines.select(*record, F.inline(F.array(*named)))
    return held.where(F.col("token").isNotNull() & (F.col("token") != NULL_MARKER))


def with_renamed_tokens(lines: DataFrame, renamed: DataFrame, domains: dict[int, str], record: list[str]) -> DataFrame:
    """Published lines with every token replaced by its new one; all else stays as written.

    ``record`` names columns that tell lines apart. Only tokens are looked up in
    ``renamed``, which must know them all; the lines are shuffled once.
    """
    new = tokens_of(lines, domains, record).join(renamed, ["domain", "token"]).groupBy(*record).agg(
        F.map_from_entries(F.collect_list(F.struct("position", "renamed"))).alias("_new"))
    fields = split_quoted(F.col("value")).getField("fields")
    replaced = F.transform(fields, lambda f, at: quote_field(F.coalesce(F.col("_new")[at + 1], f), ","))
    return lines.join(new, record, "left").select(*[c for c in lines.columns if c != "value"], join_fields(replaced, ",").alias("value"))
