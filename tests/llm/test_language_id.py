"""Tests for language ID: held-out accuracy and the effect of each signal on ambiguous text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartercast.llm import language_id, queries
from quartercast.llm.frames import read_table, create_arrow_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    make_text_batch,
)

LANGUAGE_HINT_COLUMNS = ", declared string, address string"

# This model gives German and English equal likelihood for every text.
UNIFORM_MODEL = language_id.TextModel(("de", "en"), np.full((2, 2**16), 9.0))


def identify_languages(spark, rows, model, **settings):
    columns = map(F.col, ["doc_id", "text", "declared", "address"])
    docs_df = make_documents_df(spark, rows, LANGUAGE_HINT_COLUMNS)
    fusion_settings = language_id.FusionSettings(**settings)
    return language_id.identify(docs_df, model, *columns, fusion_settings).collect()


def test_held_out_accuracy(spark, data_dir):
    docs_df = read_table(spark, data_dir / "sf0.01", "documents")
    model = language_id.fit_text_model(docs_df.filter("doc_id % 2 = 0"))
    predictions_df = language_id.identify(
        docs_df.filter("doc_id % 2 = 1"), model, F.col("lang"), F.col("text")
    )
    assert (
        np.mean(
            [
                row.accepted and row.key == row.language
                for row in predictions_df.collect()
            ]
        )
        > 0.99
    )


def test_query_covers_documents_and_pages(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    accepted_df = queries.corpus_languages(spark, source_dir).filter("accepted")
    expected_counts = tuple(
        read_table(spark, source_dir, name).count() for name in ("documents", "pages")
    )
    assert (
        accepted_df.select(F.count("doc_id"), F.count("page_id")).first()
        == expected_counts
    )


def test_declared_language_or_tld_resolves_ambiguous_text(spark):
    rows = [
        (1, "word", "en-GB", None),
        (2, "word", "", "https://u@Shop.example.uk:80/x.de"),
    ]
    rows += [(3, "word", None, None), (4, "word", "xx", "example.de")]
    predictions = sorted(identify_languages(spark, rows, UNIFORM_MODEL, wanted=("en",)))
    assert [row[1:4:2] for row in predictions] == [("en", True)] * 2 + [
        ("de", False)
    ] * 2
    assert (
        predictions[2].probability == pytest.approx(0.5, abs=1e-3)
        and predictions[3].probability > 0.8
    )


@pytest.mark.usefixtures("no_broadcast")
def test_prior_backs_off_from_host_to_domain_to_tld(spark):
    training_rows = [
        (n, f"{generate_text(n, 60, lang)} ok", lang)
        for n in range(20)
        for lang in ("en", "de")
    ]
    training_rows += [(0, "x", None)]
    model = language_id.fit_text_model(
        make_documents_df(spark, training_rows, ", lang string")
    )
    rows = [(-1, generate_text(n), None, f"{n}.other.com") for n in range(200)]
    rows += [(-1, generate_text(n, 60, "de"), None, "www.site.com") for n in range(60)]
    rows += [(-1, generate_text(n), None, "en.site.com") for n in range(15)]
    hosts = ["www.site.com", "en.site.com", "new.site.com", "new.com"]
    rows += [(doc_id, "ok", None, host) for doc_id, host in enumerate(hosts)]
    rows += [
        (4, generate_text(4), "de", "www.site.com"),
        (5, "Совсем другой язык и алфавит", None, None),
    ]
    rows += [(*row, None, None) for row in EDGE_CASE_ROWS]
    predictions = identify_languages(spark, rows, model)
    by_id = {row.key: row for row in predictions}
    assert len(predictions) == len(rows)
    assert [by_id[n].language for n in range(6)] == [
        "de",
        "en",
        "de",
        "en",
        "en",
        "und",
    ]
    assert [by_id[n][1:4] for n in (901, 902, 903)] == [("und", 0.0, False)] * 3
    assert by_id[904].accepted and by_id[None].accepted and not by_id[5].accepted


def test_extracts_declared_language_and_visible_text_from_html(spark):
    page = '<HTML class=a LANG="pt-BR"><script>x="<p>"</script><!-- y --><p>olá&nbsp;</p><style>z'
    columns = language_id.declared_language(F.col("html")), language_id.visible_text(
        F.col("html")
    )
    declared, text = (
        create_arrow_dataframe(spark, [(page,)], "html string").select(*columns).first()
    )
    assert (declared, text.split()) == ("pt", ["olá&nbsp;"])


def test_trigram_buckets_decode_html_entities():
    escaped_texts = [
        "d&eacute;j&agrave;&nbsp;&Eacute;t&#xE9;",
        "".join(f"&#{ord(c)};" for c in "язык"),
    ]
    actual, expected = (
        language_id._trigram_buckets(make_text_batch(t))
        for t in (escaped_texts, ["déjà été", "язык"])
    )
    np.testing.assert_equal(actual, expected)


def test_registered_domain_handles_multi_label_public_suffixes(spark):
    expected = {
        "www.a.co.uk": "a.co.uk",
        "b.com.br": "b.com.br",
        "x.co.com": "co.com",
        "": "",
    }
    hosts_df = create_arrow_dataframe(
        spark, [(host,) for host in expected], "host string"
    )
    domains_df = hosts_df.select("host", language_id.registered_domain(F.col("host")))
    assert dict(domains_df.collect()) == expected


def test_posterior_matches_row_by_row_bayes_rule(spark):
    rng = np.random.default_rng(0)
    model = language_id.TextModel(("de", "en"), rng.normal(0.3, 1, (2, 2**16)))
    hosts = rng.choice(["a.x.de", "b.x.de", "a.y.de", "a.x.org"], 30).tolist()
    declared = rng.choice(["", "de", "en"], 30).tolist()
    texts = [generate_text(seed, 2) for seed in range(30)]
    likelihoods, _ = model.likelihoods(make_text_batch(texts))

    def smooth_prior(row_index, keys, prior):
        peer_indices = [
            i for i, key in enumerate(keys) if key == keys[row_index] and i != row_index
        ]
        return (likelihoods[peer_indices].sum(axis=0) + 5 * prior) / (
            len(peer_indices) + 5
        )

    def apply_hint(prior, language):
        return 0.2 * prior + 0.8 * np.eye(3)[model.languages.index(language)]

    for prediction in identify_languages(
        spark, list(zip(range(30), texts, declared, hosts)), model
    ):
        row_index = prediction.key
        corpus_prior = smooth_prior(row_index, [0] * 30, np.full(3, 1 / 3))
        prior = (
            apply_hint(corpus_prior, "de")
            if hosts[row_index].endswith("de")
            else corpus_prior
        )
        for start in 4, 2, 0:
            prior = smooth_prior(row_index, [host[start:] for host in hosts], prior)
        weights = likelihoods[row_index] * prior
        if declared[row_index]:
            weights *= (
                smooth_prior(
                    row_index, declared, apply_hint(corpus_prior, declared[row_index])
                )
                / corpus_prior
            )
        assert prediction.language == ("de", "en", "und")[weights.argmax()]
        assert prediction.probability == pytest.approx(weights.max() / weights.sum())


def test_handles_empty_inputs(spark):
    empty_model = language_id.fit_text_model(
        make_documents_df(spark, [], ", lang string")
    )
    assert identify_languages(spark, [], UNIFORM_MODEL) == []
    assert identify_languages(spark, [(1, "word", "en", "a.de")], empty_model) == [
        (1, "und", 1.0, False, "und")
    ]
