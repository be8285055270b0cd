"""Synthetic labelled training data for secret detection, for use when no dataset of leaked keys is available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    explode,
    floor,
    get,
    initcap,
    lit,
    regexp_replace,
    repeat,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
)

from weekwave.llm.columns import let, extract_matches, uniform
from weekwave.llm.frames import sample_texts
from weekwave.llm.secrets import KEY_CHARACTER_PATTERN, KEY_CHARACTERS

MAX_DOCUMENTS = 200
GENERATED_SAMPLES = 30_000

# Words that are common in the names of variables, settings, files and web pages.
IDENTIFIER_WORDS = """
    abstract access account adapter add address analysis application archive array async attribute authentication
    backup base block blog body buffer build builder button cache callback category change check child class click
    client code column command common component configuration connection content context controller copy count create
    current customer data database debug default delete description development display document download element
    empty engine environment error event example exception execute export factory field file filter find first flag
    folder format framework from function get global graph group handler header helper history home http image
    implementation import index information initialize input instance interface international item java job json key
    language last layout length library link list load local lock log main manager mapping max message method min
    model module name network new next node number object of offset option order output package page parameter parse
    path policy pool process product project property provider proxy public query queue read record register remove
    request resource response result row schema search security server service session set settings size source start
    state status storage stream string style system table task template test text thread time to type update url
    user util validate value version view web window with worker write xml zone
""".split()

_WORDS_PER_IDENTIFIER = 3


def _random_choice(choices: Column, *seed_cols: Column | str) -> Column:
    return choices[floor(uniform(*seed_cols) * size(choices)).cast("int")]


def _random_identifier(words: Column) -> Column:
    """Join the words using a random naming convention, or occasionally generate a number, date or placeholder."""
    first_word = get(words, 0)
    hash_value = F.abs(F.hash(words).cast("long"))
    capitalised = transform(words, lambda word: initcap(word))
    styles = array(
        *(concat_ws(separator, words) for separator in ("", "_", "-", "/")),
        *(upper(concat_ws(separator, words)) for separator in ("", "_")),
        *(concat_ws(separator, capitalised) for separator in ("", "-")),
        concat_ws("", first_word, F.slice(capitalised, 2, _WORDS_PER_IDENTIFIER)),
        concat(concat_ws("_", words), (hash_value % 100).cast("string")),
        concat_ws(
            "-",
            first_word,
            date_from_unix_date((hash_value % 25_000).cast("int")).cast("string"),
        ),
        hash_value.cast("string"),
        concat(
            first_word,
            repeat(_random_choice(split(lit(KEY_CHARACTERS), ""), hash_value), 8),
        ),
    )
    return _random_choice(styles, words)


def _random_key(seed: Column) -> Column:
    """Generate a synthetic key by hashing ``seed`` and applying a common key encoding."""
    digest = sha2(seed.cast("string"), 384)
    base64 = F.base64(unhex(digest))
    encodings = array(
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        *(
            regexp_replace(base64, f"[^{alphabet}]", "")
            for alphabet in ("A-Za-z0-9", "A-Z0-9", "a-z0-9")
        ),
    )
    return substring(_random_choice(encodings, seed), 1, 32)


def build_labelled_samples(
    docs: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    n_synthetic: int = GENERATED_SAMPLES,
) -> DataFrame:
    """Build training rows of ``token`` and ``is_secret`` for ``fit_secret_model``.

    Positive samples are ``n_synthetic`` random keys. Negative samples are the same number of identifiers built from
    ``IDENTIFIER_WORDS``, plus identifiers built from up to ``max_documents`` texts in ``docs`` to avoid false
    positives on long words in the corpus's languages. If ``docs`` has no text, only synthetic samples are returned.
    """
    seeds = docs.sparkSession.range(n_synthetic)
    corpus_words = extract_matches(
        col("text"),
        f"(?<!{KEY_CHARACTER_PATTERN})[a-z]{{2,24}}(?!{KEY_CHARACTER_PATTERN})",
    )

    def chunk_words(words: Column) -> Column:
        starts = sequence(lit(0), size(words), lit(_WORDS_PER_IDENTIFIER))
        return transform(
            starts, lambda start: F.slice(words, start + 1, _WORDS_PER_IDENTIFIER)
        )

    corpus_phrases = sample_texts(docs, lit("all"), max_documents).select(
        explode(let(corpus_words, chunk_words))
    )
    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    synthetic_phrases = seeds.select(
        array(
            *(
                _random_choice(vocabulary, "id", lit(i))
                for i in range(_WORDS_PER_IDENTIFIER)
            )
        )
    )
    phrases = (
        corpus_phrases.union(synthetic_phrases).toDF("words").filter(size("words") > 0)
    )
    negative_samples = phrases.select(_random_identifier(col("words")), lit(False))
    return negative_samples.union(seeds.select(_random_key(col("id")), lit(True))).toDF(
        "token", "is_secret"
    )
