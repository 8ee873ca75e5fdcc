"""Tests for HTML block parsing, the linear-chain CRF and main text extraction on held-out pages.

The CRF is checked against brute-force enumeration. All pages are synthetic.
"""

import itertools
import random

import numpy as np
import pytest

from playa.llm.crf import ChainModel, Item, train_chains
from playa.llm.html_blocks import extract_leaf_blocks
from playa.llm.main_text import extract_main_text, train_extractor
from tests.llm.prose import generate_text
from tests.support import assert_same_rows, get_query_plan, collect_rows

LABELLED_HTML_SCHEMA = "html string, main_text string"


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<!DOCTYPE html><title>t</title><p> a\n <b>b</b>c <p>d<br>e</br></i><hr/>f",
            ["a bc", "d", "e", "f"],
        ),
        (
            '<SCRIPT>if (a<b) "</p><!--"</Script ><style>p{}</style>a<!-- <p>x -->b',
            ["ab"],
        ),
        (
            '<p title="a>b" class=x>1 < 2 &amp;amp; &lt;p&gt; &#x1F335;&eacute;<p>&nbsp;',
            ["1 < 2 &amp; <p> 🌵é"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e<script>never closed",
            ["a", "b", "c", "d", "e"],
        ),
        ("a<p class='cut off", ["a"]),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000 + "<a" * 20_000, ["deep"]),
        ("", []),
    ],
    ids=range(7),
)
def test_extracts_leaf_block_text(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_tracks_block_ancestry_with_missing_end_tags():
    page = '<nav><li><a>home<li>plain</nav><article><p class="AdSlot">buy<p>a <a>link</a><p hidden>x</article>y'
    actual = [
        (block.element.hint, block.link_chars, "article" in block.element.ancestry)
        for block in extract_leaf_blocks(page)
    ]
    article_blocks = [("advert", 0, True), ("content", 4, True), ("hidden", 0, True)]
    assert actual == [
        ("menu", 4, False),
        ("menu", 0, False),
        *article_blocks,
        ("none", 0, False),
    ]


def score(model, chain, labels):
    emission_scores = [
        model.weights[model.numbers[feature], y]
        for item, y in zip(chain, labels)
        for feature in item.features
    ]
    return sum(emission_scores) + sum(
        model.transitions[item.link, a, b]
        for item, a, b in zip(chain[1:], labels, labels[1:])
    )


def generate_random_chains(rng):
    return [
        [Item(rng.sample("abcd", 2), rng.randrange(2)) for _ in range(size)]
        for size in (5, 0, 1, 7, 2, 6)
    ]


def enumerate_label_sequences(chain):
    return list(itertools.product((0, 1), repeat=len(chain)))


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(1)
    chains = generate_random_chains(random.Random(1))
    model = ChainModel(
        dict(zip("abcd", range(4))), rng.normal(size=(5, 2)), rng.normal(size=(2, 2, 2))
    )
    best_labels = [
        max(
            enumerate_label_sequences(chain),
            key=lambda labels: score(model, chain, labels),
        )
        for chain in chains
    ]
    assert model.decode(chains).tolist() == list(itertools.chain(*best_labels))


def test_training_minimizes_regularized_loss():
    rng = random.Random(2)
    chains = generate_random_chains(rng)
    true_labels = [rng.choice(enumerate_label_sequences(chain)) for chain in chains]
    model = train_chains(
        chains, list(itertools.chain(*true_labels)), link_kinds=2, penalty=1.0
    )

    def compute_loss():
        log_normalizers = [
            np.logaddexp.reduce(
                [score(model, chain, y) for y in enumerate_label_sequences(chain)]
            )
            for chain in chains
        ]
        neg_log_likelihood = sum(log_normalizers) - sum(
            score(model, chain, labels) for chain, labels in zip(chains, true_labels)
        )
        return (
            neg_log_likelihood
            + (np.sum(model.weights**2) + np.sum(model.transitions**2)) / 2
        )

    trained_loss = compute_loss()
    for params, delta in itertools.product(
        (model.weights, model.transitions), (-0.02, 0.02)
    ):
        for index in np.ndindex(params.shape):
            params[index] += delta
            assert compute_loss() > trained_loss
            params[index] -= delta


def labelled_page(seed):
    rng = random.Random(seed)

    def make_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    lines = [
        make_text(2, 8),
        *(
            f"{make_text(30, 70) if n < 2 else make_text(1, 50)}."
            for n in range(rng.randint(2, 8))
        ),
    ]
    links = "".join(f'<li><a href="/">{make_text(1, 3)}</a>' for _ in range(4))
    semantic_layout = (
        "article",
        f'<div class="ad">{make_text(3, 40)}.</div>',
        f'<div id="comments"><p>{make_text(3, 60)}.</div>',
    )
    tag, advert, comments = rng.choice([semantic_layout, ("div", "", "")])
    body = f"<h1>{lines[0]}</h1><p>{lines[1]}</p>{advert}<p>{'<p>'.join(lines[2:])}"
    return (
        f"<div><ul>{links}</ul></div><{tag}>{body}</{tag}>{comments}<div>&copy; {make_text(2, 9)}</div>",
        "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(frame):
    return train_extractor(
        frame(
            [*map(labelled_page, range(80)), (None, "x"), ("", "")],
            LABELLED_HTML_SCHEMA,
        ),
        most_pages=60,
    )


def test_held_out_pages_are_extracted_exactly(frame, model):
    extracted_df = extract_main_text(
        frame([labelled_page(seed) for seed in range(100, 300)], LABELLED_HTML_SCHEMA),
        model,
    )
    assert extracted_df.filter("text = main_text").count() == 200
    assert "Exchange" not in get_query_plan(extracted_df)


def test_handles_edge_case_pages(frame, model):
    lines = [f"{generate_text(1, 20)}."] * 20_000
    rows = [
        (None, ""),
        ("", ""),
        *[labelled_page(7)] * 2,
        ("<p>".join(["<article>", *lines]), "\n".join(lines)),
    ]
    extracted_df = extract_main_text(
        frame(rows, LABELLED_HTML_SCHEMA).selectExpr("*", "1 AS text"), model
    )
    assert_same_rows(extracted_df, [(*row, row[1]) for row in rows])


def test_handles_empty_inputs(frame, model):
    assert extract_main_text(frame([], LABELLED_HTML_SCHEMA), model).isEmpty()
    untrained_model = train_extractor(frame([], LABELLED_HTML_SCHEMA))
    assert collect_rows(
        extract_main_text(
            frame([labelled_page(1)], LABELLED_HTML_SCHEMA), untrained_model
        ).select("text")
    ) == [("",)]
