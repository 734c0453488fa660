"""Texts that are made up for the tests."""

from tests.support import collect_dicts

CLASHING_NAMES = """
    row word key KEPT keep_id group_size digest suspect shared place wanted score guess lang_pred n_shingles
    circle size text_key bytes start spans findings rule_0 rate copies draw found posteriors n_tokens token_ids col
    component_id host wrapper id vector terms dotted.name
""".split()

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tas",
    "bu",
    "vel",
    "dor",
    "ine",
    "po",
    "sha",
    "gri",
)


def words(rng, num_words, syllables=SYLLABLES):
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng, num_words, syllables=SYLLABLES):
    return " ".join(words(rng, num_words, syllables))


def replace_random_words(rng, text, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"w{rng.randrange(10**9)}"
    return " ".join(tokens)


def check_and_get_retained_ids(filtered_df, input_df):
    """Assert that a filter preserved the schema and row values, then return the retained ids, sorted nulls first."""
    assert filtered_df.dtypes == input_df.dtypes
    filtered_rows = collect_dicts(filtered_df)
    input_rows = collect_dicts(input_df)
    assert all(row in input_rows for row in filtered_rows)
    return sorted(
        (row["doc_id"] for row in filtered_rows),
        key=lambda doc_id: (doc_id is not None, doc_id),
    )
