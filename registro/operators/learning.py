"""Models trained with Spark ML on register attributes.

Both jobs hold out the roots whose number ends in 0 (``cnpj_basico % 10 ==
0``), train on the rest and return predictions for the held-out sites, so
their quality can be measured on data the model never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.functions.money import parse_money
from registro.functions.text import fold_accents
from registro.operators.sites import division
from registro.operators.skew import salted_join
from registro.schemas import KEY


def _held_out(df: DataFrame):
    test = F.pmod(F.col("cnpj_basico"), F.lit(10)) == 0
    return df.where(~test), df.where(test)


def _year(c):
    return F.floor(c / 10000).cast("double")


def closure_examples(sites: DataFrame, empresa: DataFrame, simples_mei: DataFrame) -> DataFrame:
    """One row per KEY whose rows are all active (label 0) or all closed
    (label 1), with site, company and regime attributes (never the status
    columns themselves)."""
    site_cols = [
        "id_matriz_filial", "dt_inicio_atividade", "cnae_fiscal_principal", "cnae_fiscal_secundaria",
        "uf", "pais", "nome_fantasia", "correio_eletronico", "ddd_1", "telefone_2", "fax", "complemento",
    ]
    per_key = sites.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("situacao_cadastral") == 2, True)).alias("_a"),
        F.count(F.when(F.col("situacao_cadastral") == 8, True)).alias("_c"),
        F.max(F.struct(*site_cols)).alias("s"),
    ).where((F.col("_a") == F.col("_n")) | (F.col("_c") == F.col("_n")))
    per_key = per_key.select(*KEY, (F.col("_c") == F.col("_n")).cast("int").alias("rotulo"), "s.*")

    regimes = simples_mei.groupBy("cnpj_basico").agg(
        F.max((F.col("opcao_simples") == "S").cast("double")).alias("simples"),
        F.max((F.col("opcao_mei") == "S").cast("double")).alias("mei"),
        F.max((F.col("dt_exclusao_simples") > 0).cast("double")).alias("saiu_simples"),
        F.max((F.col("dt_exclusao_mei") > 0).cast("double")).alias("saiu_mei"),
    )
    companies = empresa.select(
        "cnpj_basico",
        F.col("porte_empresa").cast("double").alias("porte"),
        F.coalesce(F.col("natureza_juridica"), F.lit(-1)).cast("string").alias("natureza"),
        F.log1p(F.greatest(parse_money(F.col("capital_social")).cast("double"), F.lit(0.0))).alias("capital"),
    ).join(regimes, "cnpj_basico", "left")
    sites_per_root = sites.select(*KEY).distinct().groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("filiais"))
    companies = companies.join(sites_per_root, "cnpj_basico", "left")
    joined = salted_join(per_key, companies, ["cnpj_basico"], ["cnpj_ordem", "cnpj_dv"], how="left")
    start = F.col("dt_inicio_atividade")
    return joined.select(
        *KEY,
        "rotulo",
        _year(start).alias("ano_inicio"),
        F.pmod(F.floor(start / 100), F.lit(100)).cast("double").alias("mes_inicio"),
        F.col("id_matriz_filial").cast("double").alias("matriz"),
        F.coalesce(division(F.col("cnae_fiscal_principal")), F.lit("??")).alias("divisao"),
        F.coalesce(F.col("uf"), F.lit("??")).alias("estado"),
        F.coalesce(F.size(F.split(F.col("cnae_fiscal_secundaria"), ",")), F.lit(0)).cast("double").alias("secundarias"),
        F.col("pais").isNotNull().cast("double").alias("exterior"),
        F.col("nome_fantasia").isNotNull().cast("double").alias("tem_nome"),
        F.col("correio_eletronico").isNotNull().cast("double").alias("tem_email"),
        F.col("ddd_1").isNotNull().cast("double").alias("tem_telefone"),
        F.col("telefone_2").isNotNull().cast("double").alias("tem_telefone_2"),
        F.col("fax").isNotNull().cast("double").alias("tem_fax"),
        F.col("complemento").isNotNull().cast("double").alias("tem_complemento"),
        F.coalesce("porte", F.lit(-1.0)).alias("porte"),
        F.coalesce("natureza", F.lit("?")).alias("natureza"),
        F.coalesce("capital", F.lit(-1.0)).alias("capital"),
        F.coalesce("simples", F.lit(-1.0)).alias("simples"),
        F.coalesce("mei", F.lit(-1.0)).alias("mei"),
        F.coalesce("saiu_simples", F.lit(-1.0)).alias("saiu_simples"),
        F.coalesce("saiu_mei", F.lit(-1.0)).alias("saiu_mei"),
        F.coalesce(F.col("filiais").cast("double"), F.lit(0.0)).alias("filiais"),
    )


# Registration age carries most of the signal; the other attributes are kept
# few so that shallow trees do not fit noise on small registers.
NUMERIC_FEATURES = ["ano_inicio", "mes_inicio", "matriz", "filiais", "porte", "capital", "simples", "mei", "saiu_simples"]
CATEGORICAL_FEATURES: list[str] = []


def closure_risk_model(sites: DataFrame, empresa: DataFrame, simples_mei: DataFrame, seed: int = 7) -> DataFrame:
    """Gradient-boosted trees scoring how likely a site is closed."""
    examples = closure_examples(sites, empresa, simples_mei).fillna(-1.0, subset=NUMERIC_FEATURES)
    train, test = _held_out(examples)
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL_FEATURES
    ]
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + [f"{c}_i" for c in CATEGORICAL_FEATURES], outputCol="features",
        handleInvalid="keep",
    )
    gbt = GBTClassifier(labelCol="rotulo", featuresCol="features", maxIter=30, maxDepth=3, maxBins=64, seed=seed)
    model = Pipeline(stages=[*indexers, assembler, gbt]).fit(train)
    scored = model.transform(test)
    return scored.select(
        *KEY, vector_to_array("probability")[1].alias("probabilidade"), F.col("rotulo").cast("int").alias("rotulo")
    )


def division_examples(sites: DataFrame) -> DataFrame:
    """KEYs whose rows all carry the same trade name and primary code."""
    # "All rows carry the same value" is min == max over non-NULL values with
    # no NULL row: plain aggregates, no distinct-count expansion.
    per_key = sites.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("nome_fantasia").alias("_nn"),
        F.count("cnae_fiscal_principal").alias("_nc"),
        F.min("nome_fantasia").alias("nome_fantasia"),
        F.max("nome_fantasia").alias("_nome_max"),
        F.min("cnae_fiscal_principal").alias("codigo"),
        F.max("cnae_fiscal_principal").alias("_codigo_max"),
    )
    ok = (
        (F.col("_n") == F.col("_nn"))
        & (F.col("_n") == F.col("_nc"))
        & (F.col("nome_fantasia") == F.col("_nome_max"))
        & (F.col("codigo") == F.col("_codigo_max"))
    )
    return per_key.where(ok).select(
        *KEY, "nome_fantasia", division(F.col("codigo")).alias("real"),
        F.lower(fold_accents(F.col("nome_fantasia"))).alias("_texto"),
    )


def activity_division_from_name(sites: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes over the words present in the trade name
    (accents folded, lower case), predicting the activity division.  Word
    presence beats TF-IDF here: names are short and the informative words
    (padaria, confecções, comercial) are the common ones."""
    examples = division_examples(sites)
    train, test = _held_out(examples)
    label = StringIndexer(inputCol="real", outputCol="label", handleInvalid="skip").fit(train)
    tokens = RegexTokenizer(inputCol="_texto", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2)
    tf = HashingTF(inputCol="_words", outputCol="features", numFeatures=1 << 14, binary=True)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    # Only training needs the label; a division that it never saw still gets a prediction.
    model = Pipeline(stages=[tokens, tf, nb]).fit(label.transform(train))
    back = IndexToString(inputCol="prediction", outputCol="previsto", labels=label.labels)
    return back.transform(model.transform(test)).select(*KEY, "previsto", "real")
