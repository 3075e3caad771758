"""Amounts missing from balance sheets, worked out from the other accounts.

An account is the sum of its parts, and assets equal liabilities and equity.  Known amounts
are passed up and down the account tree, one round after another, until nothing changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.text import CONSOLIDATED_TAG
from tickerlake.session import reliable_checkpoint

SHEET = ["CNPJ_CIA", "DT_REFER", "VERSAO", "ORDEM_EXERC"]
#: Amounts agree if they differ by at most this share of the larger one.
TOLERANCE = 0.001
#: The rule that total assets equal the total of liabilities and equity.
BOTH_SIDES = "="


def _agree(a: Column, b: Column) -> Column:
    return F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))


def _rule_sums(links: DataFrame, *more: Column) -> DataFrame:
    """For each rule of a sheet with a total and parts: both sums, and how many amounts are missing."""
    return links.groupBy("sheet", "rule").agg(
        F.count(F.when(F.col("amount").isNull(), 1)).alias("n_missing"), F.count(F.when(F.col("is_total"), 1)).alias("n_totals"),
        F.count(F.when(~F.col("is_total"), 1)).alias("n_parts"), F.sum(F.when(F.col("is_total"), F.col("amount"))).alias("total"),
        F.coalesce(F.sum(F.when(~F.col("is_total"), F.col("amount"))), F.lit(0.0)).alias("parts"), *more,
    ).where("n_totals = 1 AND n_parts > 0")


def filled_balance_sheets(statements: DataFrame) -> DataFrame:
    """FILLED: the amount of every account that a consolidated balance sheet leaves null, or null.

    A rule is only used at companies where it holds in over half of the balance sheets that fill
    all its amounts.  An account that two rules give different amounts stays null.  Only the sheets
    that lack an amount take part in the rounds, of which there are about as many as the tree has levels.
    """
    member = F.col("source_member")
    balance = statements.where(member.contains(CONSOLIDATED_TAG) & (member.contains("_BPA_") | member.contains("_BPP_")))
    accounts = reliable_checkpoint(balance.groupBy(F.struct(*SHEET).alias("sheet"), "CD_CONTA").agg(F.max("VL_CONTA").alias("amount")))

    code = F.col("CD_CONTA")
    parent = F.when(code.contains("."), F.regexp_extract(code, r"^(.*)\.[^.]*$", 1))
    rules = F.array_compact(F.array(
        F.struct(code.alias("rule"), F.lit(True).alias("is_total")),
        F.when(parent.isNotNull(), F.struct(parent.alias("rule"), F.lit(False).alias("is_total"))),
        F.when(code.isin("1", "2"), F.struct(F.lit(BOTH_SIDES).alias("rule"), (code == "1").alias("is_total"))),
    ))
    links = accounts.select("sheet", "CD_CONTA", "amount", F.inline(rules))
    kept = _rule_sums(links).where("n_missing = 0").groupBy(F.col("sheet.CNPJ_CIA").alias("company"), "rule").agg(
        F.avg(_agree(F.col("total"), F.col("parts")).cast("int")).alias("share")
    ).where("share > 0.5").drop("share")
    missing = accounts.where("amount IS NULL").select("sheet", "CD_CONTA")
    links = links.join(missing.select("sheet").distinct(), "sheet", "left_semi").withColumn("company", F.col("sheet.CNPJ_CIA"))
    links = reliable_checkpoint(links.join(kept, ["company", "rule"]).drop("company"))

    rounds = []
    while True:
        absent = F.max(F.when(F.col("amount").isNull(), F.struct("CD_CONTA", "is_total"))).alias("absent")
        given = F.when(F.col("absent.is_total"), F.col("parts")).otherwise(F.col("total") - F.col("parts"))
        found = _rule_sums(links, absent).where("n_missing = 1").select("sheet", "absent.CD_CONTA", given.alias("given"))
        found = reliable_checkpoint(found.groupBy("sheet", "CD_CONTA").agg(
            F.avg("given").alias("FILLED"), F.min("given").alias("least"), F.max("given").alias("most")
        ).where(_agree(F.col("least"), F.col("most"))).drop("least", "most"))
        if found.isEmpty():
            break
        rounds.append(found)
        links = reliable_checkpoint(links.join(found, ["sheet", "CD_CONTA"], "left").withColumn("amount", F.coalesce("amount", "FILLED")).drop("FILLED"))
    filled = reduce(DataFrame.unionByName, rounds, found)
    return missing.join(filled, ["sheet", "CD_CONTA"], "left").select("sheet.*", "CD_CONTA", "FILLED")
