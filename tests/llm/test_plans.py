"""Tests that query plans avoid unnecessary or repeated Python UDF calls and text shuffles."""

import re

import pytest

from knotwork.llm import bpe, queries
from knotwork.llm.domains import train_domain_classifier
from knotwork.llm.exact_dedup import drop_exact_duplicates
from knotwork.llm.tables import get_default_tokenizer_path, read_table
from knotwork.llm.tasks import BATCH_BYTES_CONF_KEY, limit_arrow_batch_size
from knotwork.llm.text_measures import compute_text_metrics
from tests.llm.corpus import Corpus
from tests.support.frames import settings


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    duplicates = [(n, "one text", "en", None, None) for n in range(3)]
    return Corpus.written(
        tmp_path_factory.mktemp("plans"), {"documents": duplicates}
    ).folder


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query", [queries.bpe_digests, queries.page_main_texts, queries.quality_scores]
)
def test_row_level_query_uses_one_udf_and_no_shuffle(spark, folder, plan_of, query):
    plan = plan_of(query(spark, folder))
    assert len(set(re.findall(r"pythonUDF\d+#\d+", plan))) == 1
    assert "Exchange" not in plan


def test_decoding_does_not_recompute_encoding(spark, folder, plan_of):
    encoded = bpe.encode(
        read_table(spark, folder, "documents"), get_default_tokenizer_path()
    )
    assert (
        plan_of(bpe.decode(encoded, get_default_tokenizer_path())).count("bpe_ids(")
        == 1
    )


def test_text_metrics_and_classification_use_built_in_functions(spark, folder, plan_of):
    docs = read_table(spark, folder, "documents")
    metrics_plan = plan_of(compute_text_metrics(docs))
    classifier_plan = plan_of(
        train_domain_classifier(docs, ["en"], "lang").posteriors(docs)
    )
    assert not re.search("Python|Arrow|Pandas", metrics_plan + classifier_plan)
    assert "Exchange" not in metrics_plan
    assert classifier_plan.index("Exchange hash") < classifier_plan.index("partial_")


def test_hot_key_duplicates_are_removed_before_shuffle(spark, folder, plan_of):
    plan = plan_of(drop_exact_duplicates(read_table(spark, folder, "documents")))
    assert re.search(
        r"Exchange hashpartitioning.*Filter.*BroadcastHashJoin", plan, re.DOTALL
    )


def test_configured_arrow_batch_limit_is_preserved(spark):
    with settings(spark, {BATCH_BYTES_CONF_KEY: "12345678"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_CONF_KEY) == "12345678"
