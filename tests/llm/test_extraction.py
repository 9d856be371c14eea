"""Tests for main-text extraction and its underlying tree model. The handwritten pages are synthetic test data."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tarmac.llm.extraction import (
    MAX_EXAMPLE_DEPTH,
    extract_main_text,
    fit_page_model,
    label_by_landmarks,
)
from tarmac.llm.queries import extract_page_texts
from tarmac.llm.tree_model import Forest, TreeModel
from tests.llm.corpora import edge_case_pages, generate_text, read_rows, write_corpus
from tests.llm.layouts import (
    ARTICLE_TEXT,
    layout_pages,
    pages_with_misleading_names,
    site_templates,
)
from tests.support import assert_same_rows, collect_rows


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    features = rng.normal(size=(7, 4))
    edge_types = rng.integers(2, size=7)
    model = TreeModel(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))

    nodes, expected = np.arange(7), np.zeros((7, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_scores = model.edges[edge_types, states[parents], states][depths > 0]
        expected[nodes, states] += np.exp(
            (features @ model.nodes)[nodes, states].sum() + edge_scores.sum()
        )
    marginals, _ = model.marginals(Forest(parents, depths), features, edge_types)
    assert marginals == pytest.approx(expected / expected.sum(axis=1, keepdims=True))


def extract_article_text(markup: str) -> str:
    blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1])
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@pytest.mark.parametrize("with_layouts", [False, True])
@pytest.mark.parametrize("with_sample", [False, True])
def test_extracts_article_text_from_every_page(
    spark, folders, tmp_path, with_sample, with_layouts
):
    pages = edge_case_pages()
    if with_layouts:
        pages += [
            (None, name, markup, ARTICLE_TEXT)
            for name, markup in layout_pages().items()
        ]
        pages += [
            (None, name, *page) for name, page in pages_with_misleading_names().items()
        ]
    if with_sample:
        sample = read_rows(folders["sample"], "pages", "page_id", "url", "html")
        pages += [
            (*page, markup, extract_article_text(markup)) for *page, markup in sample
        ]
    corpus_dir = write_corpus(
        tmp_path, ["text", "fields"], pages=[page[:3] for page in pages]
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in pages]
    assert_same_rows(collect_rows(extract_page_texts(spark, corpus_dir)), expected)


def test_trained_model_outperforms_prior_and_landmark_baselines_on_other_templates(
    spark, tmp_path
):
    pages = [page for seed in range(8) for page in site_templates(seed)]
    corpus_dir = write_corpus(
        tmp_path,
        pages=[(page_id, None, markup) for page_id, (markup, _) in enumerate(pages)],
    )
    pages_df = spark.createDataFrame(pages, "html string, main_text string").coalesce(2)
    trained = sum(
        row.text == pages[row.page_id][1]
        for row in collect_rows(extract_page_texts(spark, corpus_dir))
    )
    untrained = (
        extract_main_text(pages_df, fit_page_model(pages_df.limit(0)))
        .where("text = main_text")
        .count()
    )
    baseline = len(set(collect_rows(label_by_landmarks(pages_df))) & set(pages))
    assert trained >= 0.75 * len(pages) and trained > max(untrained, baseline), (
        trained,
        untrained,
        baseline,
    )


def test_extracts_unseen_pages_without_semantic_tags_or_classes(spark, folders):
    def strip_semantic_markup(markup):
        return re.sub(r"<(/?)(article|footer|nav)>", r"<\1div>", markup).replace(
            ' class="ad"', ""
        )

    pages = read_rows(folders["sample"], "pages", "html")
    model = fit_page_model(
        label_by_landmarks(spark.createDataFrame(pages[::2], "html string"))
    )
    held_out = [
        (strip_semantic_markup(markup), extract_article_text(markup))
        for (markup,) in pages[1::2]
    ]
    extracted_df = extract_main_text(
        spark.createDataFrame(held_out, "html string, main_text string"), model
    )
    assert extracted_df.where("text = main_text").count() >= 0.95 * len(held_out)


def test_training_skips_pages_exceeding_max_depth(spark):
    deep_df = spark.createDataFrame(
        [("<div>" * MAX_EXAMPLE_DEPTH + "text", "text")],
        "html string, main_text string",
    )
    assert (
        fit_page_model(deep_df).nodes == fit_page_model(deep_df.limit(0)).nodes
    ).all()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert extract_page_texts(spark, write_corpus(tmp_path)).isEmpty()


def test_training_on_labels_overrides_incorrect_prior(spark):
    def make_page(seed):
        links = [generate_text(10 * seed + line, 4) for line in range(2 + seed % 3)]
        list_items = "".join(f"<li><a href=x>{link}</a>" for link in links)
        return (
            f"<ul>{list_items}</ul><div><p>{generate_text(-seed, 80)}</p></div>",
            "\n".join(links),
        )

    pages = [make_page(seed) for seed in range(40)]
    train_df, test_df = (
        spark.createDataFrame(split, "html string, main_text string")
        for split in (pages[:20], pages[20:])
    )
    assert (
        extract_main_text(test_df, fit_page_model(train_df.limit(0)))
        .where("text = main_text")
        .isEmpty()
    )
    assert (
        extract_main_text(test_df, fit_page_model(train_df))
        .where("text != main_text")
        .isEmpty()
    )
