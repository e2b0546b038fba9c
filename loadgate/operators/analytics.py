"""Analytic queries over typed feeds: the aggregates, windows, joins and
set operations that rules and notebooks run on published tables.

All are plain DataFrame plans. Aggregations run partially before their
shuffle, so a hot key (the suspense account holds about a tenth of all
ledger lines) costs one partial row per task, not a skewed task. Windows
without a partition key run only on already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.operators.joins import left_join_skew_safe

SUSPENSE_ACCOUNT = "1190000000"
# Birth years that the staff title rule counts, written as text literals.
TITLE_RULE_YEARS = ("1992", "1993", "1995", "2021")


def underscored(df: DataFrame) -> DataFrame:
    """Column names with each space replaced by an underscore."""
    return df.select(*[F.col(f"`{c}`").alias(c.replace(" ", "_")) for c in df.columns])


def group_count(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """Rows per key (null is one group)."""
    return df.groupBy(F.col(f"`{key}`")).agg(F.count(F.lit(1)).alias(name))


def count_and_sum(ledger: DataFrame, account: str = SUSPENSE_ACCOUNT) -> DataFrame:
    """All rows, rows of one account and the sum of AMT_RPT, in one pass."""
    return ledger.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("COA") == account).alias("suspense_rows"),
        F.sum("AMT_RPT").cast("decimal(28,2)").alias("amt_rpt_sum"),
    )


def suspense_daily_balance(ledger: DataFrame, account: str = SUSPENSE_ACCOUNT) -> DataFrame:
    """Daily totals of one account: per POSTING_DATE the AMT_RPT sum and rows."""
    return (ledger.filter(F.col("COA") == account)
            .groupBy("POSTING_DATE")
            .agg(F.sum("AMT_RPT").cast("decimal(28,2)").alias("amt"), F.count(F.lit(1)).alias("rows")))


def business_date_from_path(path: Column, prefix: str) -> Column:
    """The ``yyyymmdd`` date after ``<prefix>_`` in a file name; null without one."""
    return F.try_to_date(F.regexp_extract(path, rf"{prefix}_([0-9]{{8}})", 1), "yyyyMMdd")


def trial_balance(ledger: DataFrame) -> DataFrame:
    """Per account and posting month with rows: ``rows``, ``opening``,
    ``movement`` and ``closing`` balance of AMT_RPT.

    A null amount counts as 0, and rows without a date form a last month,
    null. Balances run over an account's months, of which there are few,
    never over its rows.
    """
    months = ledger.groupBy("COA", F.date_format("POSTING_DATE", "yyyy-MM").alias("posting_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("AMT_RPT"), F.lit(0)).cast("decimal(28,2)").alias("movement"))
    until = Window.partitionBy("COA").orderBy(F.col("posting_month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    closed = months.withColumn("closing", F.sum("movement").over(until).cast("decimal(28,2)"))
    return closed.select("COA", "posting_month", "rows", (F.col("closing") - F.col("movement")).cast("decimal(28,2)").alias("opening"), "movement", "closing")


def late_postings(ledger_with_path: DataFrame, prefix: str = "GLJRNL", max_days: int = 30) -> DataFrame:
    """Per business month of the file: rows, rows posted more than
    ``max_days`` before the business date, and rows without a posting date."""
    bdate = business_date_from_path(F.col("file_path"), prefix)
    late = F.datediff(F.col("business_date"), F.col("POSTING_DATE")) > max_days
    return (ledger_with_path.withColumn("business_date", bdate)
            .groupBy(F.date_format("business_date", "yyyy-MM").alias("business_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(late).alias("late_rows"),
                 F.count_if(F.col("POSTING_DATE").isNull()).alias("undated_rows")))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed (two nulls count as equal)."""
    return df.distinct()


def dense_rank_counts(staff: DataFrame, key: str = "Job Title") -> DataFrame:
    """Rows per key and a dense rank by count, largest first.

    The window has no partition key, so it runs on one task, but only over
    the aggregated rows (one per distinct key)."""
    counts = staff.groupBy(F.col(f"`{key}`").alias(key.replace(" ", "_"))).agg(F.count(F.lit(1)).alias("CNT"))
    return counts.withColumn("rnk", F.dense_rank().over(Window.orderBy(F.desc("CNT"))).cast("int"))


def grand_total(df: DataFrame, key: str = "Country") -> DataFrame:
    """Rows per key with the overall total beside each, over aggregated rows."""
    counts = df.groupBy(F.col(f"`{key}`")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.withColumn("total", F.sum("cnt").over(Window.partitionBy()).cast("bigint"))


def born_in(years, column: str = "Date of birth") -> Column:
    """Rows whose date's year is one of the given years (text literals)."""
    return F.year(F.col(f"`{column}`")).isin([int(y) for y in years])


def titles_born_in(staff: DataFrame, years) -> DataFrame:
    return (staff.filter(born_in(years))
            .groupBy(F.col("`Job Title`").alias("Job_Title")).agg(F.count(F.lit(1)).alias("CNT")))


def staff_title_union(staff: DataFrame) -> DataFrame:
    """Titles counted for the rule years (A) and for 2021 alone (B),
    concatenated keeping duplicates and marked by source."""
    a = titles_born_in(staff, TITLE_RULE_YEARS).select(F.lit("A").alias("src"), "Job_Title", "CNT")
    b = titles_born_in(staff, ("2021",)).select(F.lit("B").alias("src"), "Job_Title", "CNT")
    return a.unionAll(b)


def year_filter_count(staff: DataFrame) -> DataFrame:
    return staff.agg(F.count_if(born_in(TITLE_RULE_YEARS)).alias("CNT"))


def staff_filter(staff: DataFrame) -> DataFrame:
    """Equality, AND, IS NOT NULL and IN predicates; exact comparison."""
    kept = staff.filter(F.col("Sex").isin("Male", "Female")
                        & F.col("`Date of birth`").isNotNull()
                        & F.col("`Job Title`").isNotNull()
                        & (F.col("Index") == 1))
    return kept.select(F.col("`User Id`").alias("User_Id"), "Sex",
                       F.col("`Date of birth`").alias("Date_of_birth"), F.col("`Job Title`").alias("Job_Title"))


def customer_projection(customers: DataFrame, source: str) -> DataFrame:
    """Selected, renamed columns with spaces in their names, plus a constant."""
    return customers.select(
        F.col("`Customer Id`").alias("customer_id"), F.col("`First Name`").alias("first_name"),
        F.col("Email").alias("email"), F.col("`Subscription Date`").alias("subscribed"),
        F.lit(source).alias("source"))


def customer_left_join(web: DataFrame, master: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Web customers left-joined to master customers on the exact id; a
    customer with very many master rows is split across tasks."""
    w = web.select(F.col("`Customer Id`").alias("customer_id"), F.col("Email").alias("web_email"))
    m = master.select(F.col("`Customer Id`").alias("m_id"), F.col("Email").alias("master_email"),
                      F.col("Country").alias("master_country"))
    return (left_join_skew_safe(w, m, "customer_id", "m_id", hot_rows=hot_rows)
            .select("customer_id", "web_email", "master_email", "master_country"))


def limit_rows(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a bounded top-k)."""
    return df.orderBy(*order).limit(n)


def widen_columns(df: DataFrame, width: int = 240, prefix: str = "Cloned_") -> DataFrame:
    """Append ``width`` columns for a fixed-layout output: a copy of each
    existing column named ``<prefix><name>``, then empty-text fillers named
    ``<prefix><i>`` (1-based position among the appended columns). One
    projection, however wide."""
    names = df.columns
    extra = [F.col(f"`{names[i]}`").alias(f"{prefix}{names[i]}") if i < len(names)
             else F.lit("").alias(f"{prefix}{i + 1}") for i in range(width)]
    return df.select(*[F.col(f"`{n}`") for n in names], *extra)
