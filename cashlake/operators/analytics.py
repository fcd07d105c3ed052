"""Ledger analytics: supplier name clean-up and entity resolution, double postings,
amount outliers, recurring payments, approximate dashboard aggregates, audit sampling,
item-code suggestion and net-flow forecasts.

None of these gathers a whole group into one task or builds all pairs of a group:
medians are found from per-value counts and running sums; near-duplicate names are
linked through shared one-deletion keys, each key group joined as a star to its smallest
member; double postings are matched on an equi-join of key and span of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashlake.functions.parsing import parse_amount, parse_entry_date
from cashlake.operators.components import connected_components
from cashlake.operators.dimensions import UNALLOCATED_CODE, with_default
from cashlake.operators.joins import broadcast_if_small
from cashlake.operators.keys import range_index
from cashlake.operators.reports import OUTFLOW, monthly_flows
from cashlake.session import checkpoint


# ---------------------------------------------------------------- supplier names

def supplier_key(label: Column) -> Column:
    """Comparison key of a supplier label: trimmed, inner white space collapsed to one
    space, one trailing '.' removed, lower-cased."""
    trimmed = F.regexp_replace(label, r"^\s+|\s+$", "")
    collapsed = F.regexp_replace(trimmed, r"\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"\.$", ""))


def supplier_labels(silver: DataFrame) -> DataFrame:
    """Distinct non-empty supplier labels with their row counts and comparison keys."""
    return (silver.where(F.col("fornecedor") != "")
            .groupBy("fornecedor").agg(F.count(F.lit(1)).alias("linhas"))
            .withColumn("chave", supplier_key(F.col("fornecedor"))))


def supplier_name_variants(silver: DataFrame) -> DataFrame:
    """Keys shared by two or more labels, with the labels and the rows they hold."""
    return (supplier_labels(silver).groupBy("chave")
            .agg(F.sort_array(F.collect_list("fornecedor")).alias("variantes"),
                 F.sum("linhas").cast("bigint").alias("linhas"))
            .where(F.size("variantes") >= 2))


def _one_deletions(key: Column) -> Column:
    """Array of (position, key with the character at that position deleted)."""
    return F.transform(
        F.sequence(F.lit(1), F.length(key)),
        lambda i: F.struct(
            i.alias("pos"),
            F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key))).alias("txt")))


def _star_edges(groups: DataFrame, group_cols: list[str], node: str) -> DataFrame:
    """Edges from every node of a group to the group's smallest node. The smallest node
    comes from a partial aggregation, so a very large group is reduced map-side."""
    roots = groups.groupBy(*group_cols).agg(F.min(node).alias("_root"))
    return (groups.join(roots, group_cols)
            .where(F.col(node) != F.col("_root"))
            .select(F.col(node).alias("a"), F.col("_root").alias("b")))


def supplier_entity_resolution(silver: DataFrame, min_length: int = 10) -> DataFrame:
    """Clusters of supplier labels naming the same party: equal keys, or keys of at least
    ``min_length`` characters one edit apart, linked transitively."""
    labels = supplier_labels(silver).select("fornecedor", "chave")
    keys = labels.select("chave").distinct()
    long_keys = keys.where(F.length("chave") >= min_length)
    deletions = long_keys.select("chave", F.inline(_one_deletions(F.col("chave"))))
    # Substitution: same deletion at the same position.
    substitution = _star_edges(deletions, ["pos", "txt"], "chave")
    # Insertion or deletion: one key with a character removed equals another key.
    centres = long_keys.select(F.col("chave").alias("txt"))
    insertion = (deletions.join(centres, "txt")
                 .where(F.length("txt") >= min_length)
                 .select(F.col("chave").alias("a"), F.col("txt").alias("b")))
    components = connected_components(substitution.unionByName(insertion))
    clustered = (labels.join(components.withColumnRenamed("node", "chave"), "chave", "left")
                 .withColumn("component", F.coalesce("component", "chave")))
    summary = clustered.groupBy("component").agg(
        F.min("fornecedor").alias("grupo"), F.count(F.lit(1)).cast("bigint").alias("tamanho"))
    return clustered.join(summary, "component").select("fornecedor", "grupo", "tamanho")


# ---------------------------------------------------------------- postings

def _dated_amounts(silver: DataFrame) -> DataFrame:
    return silver.select(
        "row_ord", "instituicao", "fornecedor", "valor_texto", "numero_documento", "tipo",
        parse_amount("valor_texto").alias("valor"),
        F.to_date(parse_entry_date("data_texto")).alias("dia"))


def possible_double_postings(silver: DataFrame, max_days: int = 3) -> DataFrame:
    """Pairs of rows with equal institution, supplier and amount text, entry days at most
    ``max_days`` apart and different document numbers.

    Days are cut into spans of ``max_days`` + 1, so that the later row of a pair lies in the
    earlier one's span or the next. Most rows have no other document with their key there: these
    are found by comparing hashes, and only the rest are joined, on (key, span).
    """
    key = ["instituicao", "fornecedor", "valor_texto"]
    rows = (_dated_amounts(silver)
            .where((F.col("fornecedor") != "") & F.col("valor").isNotNull() & F.col("dia").isNotNull())
            .withColumn("_span", F.floor(F.unix_date("dia") / (max_days + 1))))
    place, document = F.xxhash64(*key, "_span").alias("_place"), F.xxhash64("numero_documento")
    reaching = rows.withColumn("_span", F.explode(F.array(F.col("_span") - 1, F.col("_span"))))
    shared = broadcast_if_small(checkpoint(
        reaching.groupBy(place).agg(F.min(document).alias("_low"), F.max(document).alias("_high"))
        .where("_low < _high").select("_place")))
    earlier = rows.withColumn("_place", place).join(shared, "_place", "left_semi").select(
        *key, "_span", "valor", F.col("row_ord").alias("r1"), F.col("numero_documento").alias("d1"), F.col("dia").alias("dia1"))
    later = reaching.withColumn("_place", place).join(shared, "_place", "left_semi").select(
        *key, "_span", F.col("row_ord").alias("r2"), F.col("numero_documento").alias("d2"), F.col("dia").alias("dia2"))
    days = F.datediff("dia2", "dia1")
    pairs = (earlier.join(later, [*key, "_span"])
             .where((F.col("d1") != F.col("d2")) & days.between(0, max_days) & ((days > 0) | (F.col("r1") < F.col("r2")))))
    return pairs.select(
        F.least("r1", "r2").alias("row_ord_a"), F.greatest("r1", "r2").alias("row_ord_b"),
        "instituicao", "fornecedor", "valor", days.alias("dias"))


# ---------------------------------------------------------------- medians and outliers

MEDIAN_RANGES = 64


def exact_median(values: DataFrame, group_cols: list[str], value_col: str, name: str,
                 ranges: int = MEDIAN_RANGES) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count), with the
    group size as ``_n``.

    A group's values are never ordered in one task: each group's values are cut into
    ``ranges`` ranges at approximate quantiles, the ranges are counted, and only the one
    or two ranges holding the middle ranks are ordered, each by its own task.
    """
    counts = values.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    cuts = counts.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, [i / ranges for i in range(1, ranges)], 10_000).alias("_cuts"),
        F.sum("_c").alias("_n"))
    v = F.col(value_col)
    ranged = (counts.join(cuts, group_cols)
              .withColumn("_r", range_index(v, F.col("_cuts")))
              .drop("_cuts"))
    per_range = ranged.groupBy(*group_cols, "_r").agg(F.sum("_c").alias("_rc"), F.first("_n").alias("_n"))
    before = F.coalesce(F.sum("_rc").over(Window.partitionBy(*group_cols).orderBy("_r")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    low = F.floor((F.col("_n") + 1) / 2)
    high = F.floor(F.col("_n") / 2) + 1
    # Ranges holding the low or high middle rank, with the rank counted inside the range.
    targets = (per_range.withColumn("_before", before)
               .withColumns({"_lo": low - F.col("_before"), "_hi": high - F.col("_before")})
               .where(((F.col("_lo") >= 1) & (F.col("_lo") <= F.col("_rc")))
                      | ((F.col("_hi") >= 1) & (F.col("_hi") <= F.col("_rc"))))
               .select(*group_cols, "_r", "_lo", "_hi", "_rc", "_n"))
    inside = (ranged.join(targets.drop("_n"), [*group_cols, "_r"])
              .withColumn("_cum", F.sum("_c").over(
                  Window.partitionBy(*group_cols, "_r").orderBy(value_col)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    lo_value = F.min(F.when((F.col("_lo") >= 1) & (F.col("_lo") <= F.col("_rc")) & (F.col("_cum") >= F.col("_lo")), v))
    hi_value = F.min(F.when((F.col("_hi") >= 1) & (F.col("_hi") <= F.col("_rc")) & (F.col("_cum") >= F.col("_hi")), v))
    medians = inside.groupBy(*group_cols).agg(
        ((lo_value.cast("double") + hi_value.cast("double")) / 2).alias(name), F.first("_n").alias("_n"))
    return medians


def amount_outliers(silver: DataFrame, min_count: int = 20, spread: float = 5.0) -> DataFrame:
    """Outflows above the supplier's median by more than ``spread`` median absolute
    deviations, for suppliers with at least ``min_count`` outflows."""
    outflows = (_dated_amounts(silver)
                .where((F.col("tipo") == OUTFLOW) & (F.col("fornecedor") != "") & F.col("valor").isNotNull())
                .withColumn("x", F.abs("valor")))
    medians = exact_median(outflows, ["fornecedor"], "x", "mediana").where(F.col("_n") >= min_count).drop("_n")
    deviations = (outflows.join(medians, "fornecedor")
                  .withColumn("dev", F.abs(F.col("x").cast("double") - F.col("mediana"))))
    mads = exact_median(deviations, ["fornecedor"], "dev", "mad").drop("_n")
    return (deviations.join(mads, "fornecedor")
            .where((F.col("mad") > 0) & (F.col("x").cast("double") > F.col("mediana") + spread * F.col("mad")))
            .select("row_ord", "fornecedor", "valor", "mediana", "mad"))


def recurring_payments(silver: DataFrame, min_months: int = 6) -> DataFrame:
    """Institution and supplier pairs with outflows in at least ``min_months`` consecutive
    calendar months (the longest run, earliest on ties), with the run's mean monthly total."""
    outflows = (_dated_amounts(silver)
                .where((F.col("tipo") == OUTFLOW) & (F.col("fornecedor") != "")
                       & F.col("valor").isNotNull() & F.col("dia").isNotNull()))
    pair = ["instituicao", "fornecedor"]
    months = (outflows.withColumn("_m", F.year("dia") * 12 + F.month("dia") - 1)
              .groupBy(*pair, "_m").agg(F.sum(F.abs("valor")).alias("_total")))
    islands = months.withColumn(
        "_run", F.col("_m") - F.row_number().over(Window.partitionBy(*pair).orderBy("_m")))
    runs = islands.groupBy(*pair, "_run").agg(
        F.count(F.lit(1)).alias("meses"), F.min("_m").alias("_start"), F.sum("_total").alias("_sum"))
    best = runs.withColumn("_k", F.row_number().over(
        Window.partitionBy(*pair).orderBy(F.col("meses").desc(), F.col("_start").asc())))
    return (best.where((F.col("_k") == 1) & (F.col("meses") >= min_months))
            .select(*pair, F.col("meses").cast("int"),
                    F.make_date((F.col("_start") / 12).cast("int"), (F.col("_start") % 12 + 1).cast("int"),
                                F.lit(1)).alias("inicio"),
                    (F.col("_sum").cast("double") / F.col("meses")).alias("valor_medio")))


# ---------------------------------------------------------------- approximate aggregates

def approx_distinct_suppliers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-empty suppliers per institution (HyperLogLog++)."""
    return silver.groupBy("instituicao").agg(
        F.approx_count_distinct(F.nullif(F.col("fornecedor"), F.lit("")), rsd).cast("double").alias("fornecedores"))


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of outflow amounts per category code."""
    outflows = (silver.select("tipo", with_default("codigo_categoria", UNALLOCATED_CODE).alias("codigo_categoria"),
                              F.abs(parse_amount("valor_texto")).cast("double").alias("x"))
                .where((F.col("tipo") == OUTFLOW) & F.col("x").isNotNull()))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return (outflows.groupBy("codigo_categoria").agg(q.alias("_q"), F.count(F.lit(1)).cast("bigint").alias("saidas"))
            .select("codigo_categoria", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "saidas"))


def heavy_suppliers(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Supplier values ('' included) holding at least ``share`` of all ledger rows. Counts
    are exact: the per-supplier aggregation is partial per partition, so even a supplier
    with a third of the rows costs one small row per partition before the shuffle."""
    total = silver.agg(F.count(F.lit(1))).scalar()
    counts = silver.groupBy("fornecedor").agg(F.count(F.lit(1)).alias("_c"))
    return counts.where(F.col("_c") >= total * share).select(
        "fornecedor", F.col("_c").cast("double").alias("linhas"))


# ---------------------------------------------------------------- sampling

def audit_sample(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample: each row is drawn when a seeded hash of its
    ``row_ord`` falls below ``fraction`` (the same rows whatever the partitioning), plus
    the first row of every institution that drew none."""
    uniform = (F.xxhash64(F.col("row_ord"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
               / F.lit(float(1 << 53)))
    flagged = silver.select("row_ord", "instituicao", (uniform < fraction).alias("_drawn"))
    drawn = flagged.where("_drawn").select("row_ord", "instituicao")
    fallback = (flagged.groupBy("instituicao")
                .agg(F.min("row_ord").alias("row_ord"), F.max("_drawn").alias("_any"))
                .where(~F.col("_any")).select("row_ord", "instituicao"))
    return drawn.unionByName(fallback)


# ---------------------------------------------------------------- item codes

def memo_prefix(memo: Column) -> Column:
    """The memo's lead phrase: text before ' - ', else its first three words."""
    before_dash = F.regexp_extract(memo, r"^(.*?) - ", 1)
    first_words = F.regexp_extract(memo, r"^(\S+(?:\s+\S+){0,2})", 1)
    return F.lower(F.when(before_dash != "", before_dash).otherwise(first_words))


CODE_FEATURES = (
    ("descricao_categoria", "_memo"),
    ("_memo",),
    ("descricao_categoria", "fornecedor"),
    ("fornecedor",),
    ("descricao_categoria",),
)


def suggest_item_codes(silver: DataFrame, holdout_every: int = 10) -> DataFrame:
    """Suggest an item code for every unlabelled row and every holdout row (labelled rows
    whose ``row_ord`` is a multiple of ``holdout_every``, never used for training).

    A back-off vote: for each feature combination, from most to least specific, the code
    most often seen with that value in training wins; confidence is its share of the
    value's training rows. Falls back to the most common code overall.
    """
    rows = silver.select("row_ord", "codigo_item", "descricao_categoria", "fornecedor",
                         memo_prefix(F.col("historico")).alias("_memo"))
    labelled = F.col("codigo_item") != ""
    holdout = labelled & (F.col("row_ord") % holdout_every == 0)
    training = rows.where(labelled & ~holdout)
    targets = rows.where(~labelled | holdout).select("row_ord", "descricao_categoria", "fornecedor", "_memo")
    guesses = []
    for level, feature in enumerate(CODE_FEATURES):
        votes = training.groupBy(*feature, "codigo_item").agg(F.count(F.lit(1)).alias("_v"))
        best = (votes.withColumn("_total", F.sum("_v").over(Window.partitionBy(*feature)))
                .withColumn("_k", F.row_number().over(Window.partitionBy(*feature).orderBy(
                    F.col("_v").desc(), F.col("codigo_item").asc())))
                .where("_k = 1")
                .select(*feature, F.col("codigo_item").alias(f"_code{level}"),
                        (F.col("_v") / F.col("_total")).alias(f"_conf{level}")))
        guesses.append(best)
    overall = (training.groupBy("codigo_item").agg(F.count(F.lit(1)).alias("_v"))
               .orderBy(F.col("_v").desc(), F.col("codigo_item")).limit(1))
    fallback_code = overall.select("codigo_item").scalar()
    fallback_conf = overall.select(F.col("_v") / training.agg(F.count(F.lit(1))).scalar()).scalar()
    scored = targets
    for level, (feature, best) in enumerate(zip(CODE_FEATURES, guesses)):
        scored = scored.join(best, list(feature), "left")
    code = F.coalesce(*[F.col(f"_code{i}") for i in range(len(CODE_FEATURES))], fallback_code)
    confidence = F.coalesce(*[F.when(F.col(f"_code{i}").isNotNull(), F.col(f"_conf{i}"))
                              for i in range(len(CODE_FEATURES))], fallback_conf)
    return scored.select("row_ord", code.alias("codigo_sugerido"), confidence.cast("double").alias("confianca"))


# ---------------------------------------------------------------- forecasting

def forecast_monthly_net_flow(silver: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of each institution's net cash flow from a least-squares
    line through its monthly history (the mean when it has a single month). The fit uses
    five sums per institution, so any history length costs one aggregation."""
    months = monthly_flows(silver).withColumn("_t", (F.col("ano") * 12 + F.col("mes") - 1).cast("double"))
    y = F.col("liquido").cast("double")
    fit = months.groupBy("instituicao").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_t").alias("st"), F.sum(y).alias("sy"),
        F.sum(F.col("_t") * y).alias("sty"), F.sum(F.col("_t") * F.col("_t")).alias("stt"),
        F.max("_t").alias("last"))
    denominator = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denominator != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denominator).otherwise(0.0)
    intercept = (F.col("sy") - slope * F.col("st")) / F.col("n")
    ahead = fit.select("instituicao", "n", slope.alias("b"), intercept.alias("a"), "last",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("passo"))
    t = F.col("last") + F.col("passo")
    return ahead.select(
        "instituicao", F.floor(t / 12).cast("int").alias("ano"), (t % 12 + 1).cast("int").alias("mes"),
        "passo", F.round(F.col("a") + F.col("b") * t, 2).alias("liquido_previsto"),
        F.col("n").cast("bigint").alias("meses_historico"))
