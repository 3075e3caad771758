"""Models over the indicators and the panel: a revenue forecast, peer clusters,
filing anomaly scores and a price-direction classifier.

Features come from windows bounded by a company's own quarterly history and
from aggregations combined map-side; the learners are Spark ML estimators, so
training is distributed as well.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import reliable_checkpoint

FORECAST_TARGET = _dt.date(2024, 9, 30)
MIN_HISTORY = 8
RECENT_QUARTERS = 4
# Weight of the latest quarter in the forecast; the rest goes to the median of
# the last RECENT_QUARTERS quarters, which damps one-off swings.
LAST_WEIGHT = 0.5


def _array_median(arr: Column) -> Column:
    s = F.array_sort(arr)
    n = F.size(s)
    mid = F.element_at(s, (n / 2).cast("int") + 1)
    lo = F.element_at(s, (n / 2).cast("int"))
    return F.when(n == 0, F.lit(None)).when(n % 2 == 1, mid).otherwise((lo + mid) / 2)


def revenue_forecast(indicators: DataFrame, target: _dt.date = FORECAST_TARGET,
                     min_history: int = MIN_HISTORY) -> DataFrame:
    """Revenue at ``target`` forecast from earlier quarters only.

    FORECAST = LAST_WEIGHT * latest earlier revenue + (1 - LAST_WEIGHT) * median
    of the last four earlier revenues: the latest level shrunk toward a robust
    recent level.  Companies need ``min_history`` earlier non-null revenues.
    """
    r = indicators.where(F.col("RECEITA").isNotNull()).select("CNPJ", "CD_CVM", "DT_REFER", "RECEITA")
    w = Window.partitionBy("CNPJ", "CD_CVM").orderBy("DT_REFER")
    feats = r.select(
        "CNPJ", "CD_CVM", "DT_REFER", "RECEITA",
        (F.row_number().over(w) - 1).alias("n_before"),
        F.lag("RECEITA").over(w).alias("last"),
        F.collect_list("RECEITA").over(w.rowsBetween(-RECENT_QUARTERS, -1)).alias("recent"),
    )
    t = feats.where((F.col("DT_REFER") == F.lit(target)) & (F.col("n_before") >= min_history))
    forecast = F.lit(LAST_WEIGHT) * F.col("last") + F.lit(1 - LAST_WEIGHT) * _array_median(F.col("recent"))
    return t.select("CNPJ", "CD_CVM", F.col("RECEITA").alias("ACTUAL"), forecast.alias("FORECAST"))


def _safe(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def _ratios() -> list[Column]:
    return [
        _safe(F.col("ATIVO_CIRCULANTE"), F.col("PASSIVO_CIRCULANTE")).alias("current_ratio"),
        _safe(F.col("PASSIVO_CIRCULANTE"), F.col("ATIVO_TOTAL")).alias("short_debt_share"),
        _safe(F.col("PATRIMONIO_LIQUIDO"), F.col("ATIVO_TOTAL")).alias("equity_share"),
        _safe(F.col("ATIVO_CIRCULANTE"), F.col("ATIVO_TOTAL")).alias("current_asset_share"),
        _safe(F.col("LUCRO"), F.col("RECEITA")).alias("net_margin"),
        F.when(F.col("ATIVO_TOTAL") > 0, F.log10("ATIVO_TOTAL")).alias("log_assets"),
    ]


def filing_ratios(indicators: DataFrame) -> DataFrame:
    """Scale-free shape of each filing: liquidity, leverage, equity share,
    current-asset share and net margin."""
    return indicators.select("CNPJ", "CD_CVM", "DT_REFER", *_ratios())


RATIO_COLUMNS = ["current_ratio", "short_debt_share", "equity_share", "current_asset_share", "net_margin",
                 "log_assets"]


def company_clusters(indicators: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """At most ``k`` peer clusters of companies by the median shape of their filings.

    There are never more clusters than different shapes.  Per-company medians are one aggregation; scaling and k-means are Spark ML
    stages.  Companies lacking a feature take the overall median for it.  The
    per-company table is checkpointed, so fitting reads it instead of
    recomputing it from the filings at every pass.
    """
    ratios = filing_ratios(indicators)
    per_company = reliable_checkpoint(ratios.groupBy("CNPJ", "CD_CVM").agg(
        *[F.median(c).alias(c) for c in RATIO_COLUMNS], F.count(F.lit(1)).alias("N_FILINGS")))
    fills = per_company.agg(*[F.median(c).alias(c) for c in RATIO_COLUMNS]).first()
    filled = per_company.fillna({c: float(fills[c]) if fills[c] is not None else 0.0 for c in RATIO_COLUMNS})
    k = filled.select(*RATIO_COLUMNS).distinct().limit(k).count()
    if k < 2:  # Spark's k-means takes two clusters at least
        return filled.select("CNPJ", "CD_CVM", F.lit(0).alias("CLUSTER"), "N_FILINGS", *RATIO_COLUMNS, F.lit(0.0).alias("DISTANCE"))
    assembler = VectorAssembler(inputCols=RATIO_COLUMNS, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="CLUSTER")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(filled)
    out = model.transform(filled)
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.stages[-1].clusterCenters()])
    center = F.element_at(centers, F.col("CLUSTER") + 1)
    sq = F.aggregate(F.zip_with(vector_to_array("features"), center, lambda a, b: (a - b) * (a - b)),
                     F.lit(0.0), lambda acc, x: acc + x)
    return out.select("CNPJ", "CD_CVM", F.col("CLUSTER").cast("int").alias("CLUSTER"), "N_FILINGS",
                      *RATIO_COLUMNS, F.sqrt(sq).alias("DISTANCE"))


def filing_anomaly_scores(indicators: DataFrame) -> DataFrame:
    """How unusual each filing's shape is against the company's own history and
    against its peers filing for the same date.

    For every ratio, a z-score within the company (OWN) and within the date
    (PEER), from means and deviations aggregated per group and joined back; the
    scores are root-mean-squares over the available ratios, and SCORE is the
    larger of the two.
    """
    ratios = reliable_checkpoint(filing_ratios(indicators))

    def stats(keys, tag):
        aggs = []
        for c in RATIO_COLUMNS:
            aggs += [F.avg(c).alias(f"{tag}_mu_{c}"), F.stddev_samp(c).alias(f"{tag}_sd_{c}")]
        return ratios.groupBy(*keys).agg(*aggs)

    j = ratios.join(stats(["CNPJ", "CD_CVM"], "own"), ["CNPJ", "CD_CVM"]).join(
        F.broadcast(stats(["DT_REFER"], "peer")), "DT_REFER")  # one row a quarter

    def rms(tag):
        zs = [F.when(F.col(f"{tag}_sd_{c}") > 0, (F.col(c) - F.col(f"{tag}_mu_{c}")) / F.col(f"{tag}_sd_{c}"))
              for c in RATIO_COLUMNS]
        sq = F.aggregate(F.array_compact(F.array(*[z * z for z in zs])), F.lit(0.0), lambda a, x: a + x)
        n = F.size(F.array_compact(F.array(*zs)))
        return F.when(n > 0, F.sqrt(sq / n))

    out = j.select("CNPJ", "CD_CVM", "DT_REFER", rms("own").alias("OWN_SCORE"), rms("peer").alias("PEER_SCORE"))
    return out.withColumn("SCORE", F.greatest("OWN_SCORE", "PEER_SCORE"))


DIRECTION_FEATURES = RATIO_COLUMNS + ["log_shares", "share_change", "revenue_growth"]


def price_direction_model(panel: DataFrame, test_from_year: int | None = None, seed: int = 11) -> DataFrame:
    """Whether a ticker's labelled-quarter median price rises over the previous
    labelled quarter, predicted from the prior quarter's indicators and share count.

    Rows are (STOCK, YEAR, QUARTER); features come from the previous row of the
    same ticker, so nothing of the predicted quarter is used.  A logistic
    regression is trained on years before ``test_from_year`` (default: the last
    year present) and scored on all rows; SPLIT tells training from held-out rows.
    Features are checkpointed once, so scaler fit, training and scoring all read
    them rather than rebuilding the panel.
    """
    p = panel.select("STOCK", "CNPJ", "CD_CVM", "DT_REFER", "YEAR", "QUARTER", "PRICE", "TOTAL_STOCKS", "RECEITA",
                     "LUCRO", "ATIVO_TOTAL", "ATIVO_CIRCULANTE", "PASSIVO_CIRCULANTE", "PATRIMONIO_LIQUIDO").distinct()
    rows = p.select("*", *_ratios())
    w = Window.partitionBy("STOCK").orderBy("YEAR", "QUARTER", "CD_CVM")
    prev = {c: F.lag(c).over(w) for c in RATIO_COLUMNS + ["PRICE", "TOTAL_STOCKS", "RECEITA"]}
    feats = rows.select(
        "STOCK", "CNPJ", "YEAR", "QUARTER", "PRICE",
        *[prev[c].alias(c) for c in RATIO_COLUMNS],
        F.when(prev["TOTAL_STOCKS"] > 0, F.log10(prev["TOTAL_STOCKS"])).alias("log_shares"),
        _safe(F.col("TOTAL_STOCKS") - prev["TOTAL_STOCKS"], prev["TOTAL_STOCKS"]).alias("share_change"),
        _safe(F.col("RECEITA") - prev["RECEITA"], F.abs(prev["RECEITA"])).alias("revenue_growth"),
        prev["PRICE"].alias("PREV_PRICE"),
    ).where(F.col("PREV_PRICE").isNotNull() & F.col("PRICE").isNotNull())
    feats = feats.withColumn("label", (F.col("PRICE") > F.col("PREV_PRICE")).cast("double"))
    feats = reliable_checkpoint(feats.fillna(0.0, subset=DIRECTION_FEATURES))
    if test_from_year is None:
        test_from_year = feats.agg(F.max("YEAR")).scalar()
    feats = reliable_checkpoint(
        feats.withColumn("SPLIT", F.when(F.col("YEAR") >= test_from_year, "test").otherwise("train")))
    assembler = VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(feats.where(F.col("SPLIT") == "train"))
    scored = model.transform(feats)
    return scored.select(
        "STOCK", "YEAR", "QUARTER", "SPLIT", "PREV_PRICE", "PRICE",
        (F.col("label") == 1.0).alias("ACTUAL_UP"),
        vector_to_array("probability")[1].alias("P_UP"),
        (F.col("prediction") == 1.0).alias("PREDICTED_UP"),
    )
