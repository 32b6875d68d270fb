"""Model predictions are identical after a save/load round trip. Texts and labels are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from signalbox.llm.language_id import LanguageModel, fit_language_model
from signalbox.llm.parameters import read_parameters, write_parameters
from signalbox.llm.quality import QualityModel, fit_quality_model
from signalbox.llm.toxicity import ToxicityChain, fit_toxicity
from tests.building import make_df
from tests.llm.corpus import generate_text

LABELLED_SCHEMA = (
    "doc_id bigint, text string, lang string, grade int, rude int, never int"
)


@pytest.fixture(scope="module")
def docs(spark):
    def make_labelled_row(doc_id):
        text = generate_text(doc_id, 20) + " zxqv" * (doc_id % 2) + " !!" * (doc_id % 3)
        return doc_id, text, "ab"[doc_id % 2], doc_id % 3, doc_id % 2, 0

    return make_df(
        spark, LABELLED_SCHEMA, [make_labelled_row(doc_id) for doc_id in range(30)]
    )


@pytest.fixture(params=["true", "false"], ids=["with examples", "without examples"])
def examples(request, docs):
    return docs.filter(request.param)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "model")


def test_quality_model_round_trip(spark, docs, examples, path):
    fitted = fit_quality_model(docs, examples)
    fitted.save(spark, path)
    assert (
        QualityModel.load(spark, path).rate(docs, 1).collect()
        == fitted.rate(docs, 1).collect()
    )


def test_toxicity_chain_round_trip_preserves_category_order(
    spark, docs, examples, path
):
    fitted = fit_toxicity(docs, examples, ["rude", "never"])
    fitted.save(spark, path)
    assert (
        ToxicityChain.load(spark, path).score(docs).collect()
        == fitted.score(docs).collect()
    )


def test_language_model_round_trip(spark, docs, examples, path):
    fitted = fit_language_model(examples)
    fitted.save(spark, path)
    loaded = LanguageModel.load(spark, path)
    assert loaded.identify(docs).collect() == fitted.identify(docs).collect()


def test_saved_model_cannot_be_overwritten_or_loaded_as_wrong_type(spark, path):
    write_parameters(spark, [{"bias": 1.5}], "bias double", path)
    with pytest.raises(AnalysisException):
        write_parameters(spark, [{"bias": 2.5}], "bias double", path)
    with pytest.raises(AnalysisException):
        QualityModel.load(spark, path)
    assert read_parameters(spark, "bias double", path) == [{"bias": 1.5}]
