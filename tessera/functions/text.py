"""Text cleaning as array expressions: tokenize, filter, lemmatize, join.

All steps are Spark higher-order functions over the token array, so a
document is cleaned inside one projection with no explode and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Word tokens: runs of letters, digits or underscore, joined by inner
#: hyphens, dots or slashes (``e-mail``, ``u.s.a``).
TOKEN_PATTERN = r"[\p{L}\p{N}_]+(?:[-./][\p{L}\p{N}_]+)*"

#: Default stop list and lemma lexicon of the cleaning step.
DEFAULT_STOPWORDS = ("from", "the")
DEFAULT_LEXICON = {"prizes": "prize", "offers": "offer", "meetings": "meeting"}


def tokenize(text: Column) -> Column:
    """Tokens of the lower-cased text, in order; [] for empty text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def token_filter(tokens: Column, stopwords: Iterable[str] = DEFAULT_STOPWORDS) -> Column:
    """Keep tokens made only of letters, longer than one character, not stop words."""
    stop = [s for s in stopwords]
    def keep(t):
        ok = t.rlike(r"^\p{L}+$") & (F.length(t) > 1)
        return ok & ~t.isin(*stop) if stop else ok
    return F.filter(tokens, keep)


def lemmatize(tokens: Column, lexicon: Mapping[str, str] = DEFAULT_LEXICON) -> Column:
    """Replace each token by its lemma; unknown tokens pass unchanged.

    The lexicon travels with the plan as a literal map, so lookups need no
    join and no regrouping by position.
    """
    if not lexicon:
        return tokens
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(lexicon.items()))])
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(m, t), t))


def clean_tokens(text: Column, stopwords: Iterable[str] = DEFAULT_STOPWORDS,
                 lexicon: Mapping[str, str] = DEFAULT_LEXICON) -> Column:
    """tokenize, filter and lemmatize."""
    return lemmatize(token_filter(tokenize(text), stopwords), lexicon)


def clean_text(text: Column, stopwords: Iterable[str] = DEFAULT_STOPWORDS,
               lexicon: Mapping[str, str] = DEFAULT_LEXICON) -> Column:
    """Cleaned lemmas joined by single spaces ('' when none)."""
    return F.array_join(clean_tokens(text, stopwords, lexicon), " ")
