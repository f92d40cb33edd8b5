"""Generate synthetic training examples for PII detection from an unlabelled corpus.

Synthetic PII values and hard negatives are inserted into text snippets sampled from the corpus, so
a model learns the values' formats and context cues as well as the corpus's ordinary text.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoptally.llm.batches import map_batches
from hoptally.llm.corpus import bounded_sample, sanitize_text
from hoptally.session import materialize_as_table

# Template syntax: # is a digit, ^ an uppercase letter, ~ a capitalised word from the snippet and
# ` a lowercase one. {h32} is 32 hexadecimal digits, {u16} 16 uppercase letters or digits,
# {m20} 20 letters or digits, and {a|b} one of the alternatives.
_STREET = "{Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way}"
_MONTH = "{January|February|March|April|May|June|July|August|September|October|November|December}"
_DATES = (
    "19##-0#-1#",
    "0#/2#/19##",
    "1#.0#.19##",
    f"{_MONTH} {{#|1#}}, 19##",
    f"2# {_MONTH} 19##",
)
_KEYS = ("{h32}", "{h40}", "{h64}", "{m24}", "{m40}", "{u32}")
_SECRET = "{token|api_key|secret|password|access_token|key}"
_DOMAIN = "{com|org|net}"

# Each entry is (kind, prefix templates, value templates). A kind of None marks a negative example.
PATTERNS: tuple[tuple[str | None, tuple[str, ...], tuple[str, ...]], ...] = (
    (
        "name",
        ("{Mr|Mrs|Ms|Dr|Prof}{.|} ", "{My|my} name is ", "Name: ", "Dear "),
        ("~ ~", "~ ^. ~"),
    ),
    ("name", ("{Mr|Mrs|Ms|Dr|Prof}. ", "{My|my} name is "), ("~", "~ ~")),
    ("address", ("", "{at|to} ", "Address: "), (f"{{#|##|###|####}} ~ {_STREET}",)),
    ("birthday", ("{born|Born} {on |}", "DOB: ", "{Date|date} of birth: "), _DATES),
    ("ssn", ("", "SSN{:|} "), ("###-##-####",)),
    (
        "telephone",
        ("", "", "{Tel|Phone|Fax}: ", "call "),
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ),
    ),
    (
        "account",
        ("", "", "{IBAN|account|card} "),
        (
            "#" * 16,
            "#### #### #### ####",
            "^^## #### #### #### #### ##",
            "####-####-####-####",
        ),
    ),
    (
        "secret",
        (f'{_SECRET} = "', f"{_SECRET} = '", f"{_SECRET}{{=|: | = }}", "Bearer "),
        _KEYS,
    ),
    ("secret", ("",), ("AKIA{u16}", "AKIA" + "^" * 16, "ghp_{m36}", "sk_live_{m24}")),
    (
        "mailbox",
        ("",),
        (f"` [at] ` [dot] {_DOMAIN}", f"`(at)`(dot){_DOMAIN}", f"`[at]`.{_DOMAIN}"),
    ),
    (None, ("", "{on|since|updated|Published} ", "Date: "), _DATES),
    (None, ("{commit|checksum|sha|build} ", "{md5|id}: ", '{hash|etag} = "'), _KEYS),
    (
        None,
        ("", "{version|Version|page|in|of|No.|chapter} ", "$"),
        (
            "#",
            "##",
            "###",
            "20##",
            "#.#",
            "#.#.",
            "#.#.##",
            "#,###",
            "##:##",
            "##-##",
            "19##-20##",
        ),
    ),
    (None, ("`. ", "~. ", "`: ", "is "), ("~", "~ ~", "~ ~", "~ ^. ~")),
    (
        None,
        ("",),
        ("## ~ ~", "### `", "######", "#####", "## ## ###", "ISBN 978-#-###-#####-#"),
    ),
    (
        None,
        ("",),
        (
            "Dear {reader|all|`}",
            "the name is `",
            f"{_SECRET} = `",
            "~ ~",
            f"~ {_STREET}",
        ),
    ),
)

_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "u": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
}
_CONTEXT_CHARACTERS = 100


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        symbol, alphabet, size, options = match.groups()
        if options:
            return _fill_template(rng.choice(options.split("|")), words, rng)
        if symbol in ("~", "`"):
            return (
                rng.choice(words).capitalize()
                if symbol == "~"
                else rng.choice(words).lower()
            )
        return "".join(rng.choices(_ALPHABETS[symbol or alphabet], k=int(size or 1)))

    return re.sub(
        r"([#^~`])|\{([hum])(\d+)\}|\{([^}]+)\}", expand_placeholder, template
    )


def _generate_example(snippet: str, seed: int) -> dict:
    rng = random.Random(seed)
    # Words with digits or an @ might be real PII, which must not be labelled as negative.
    context_words = [word for word in snippet.split() if not re.search(r"[\d@]", word)]
    words = re.findall(r"[^\W\d_]{3,}", " ".join(context_words)) or ["lorem", "ipsum"]
    kind, prefixes, values = rng.choice(PATTERNS)
    prefix, value = (
        _fill_template(rng.choice(options), words, rng)
        for options in (prefixes, values)
    )
    insert_index = rng.randint(0, len(context_words))
    left_context = " ".join([*context_words[:insert_index], prefix])
    suffix = (
        prefix[-1]
        if prefix.endswith(("'", '"'))
        else rng.choice(["", "", "", ",", ".", "!"])
    )
    span = {
        "kind": kind,
        "start": len(left_context),
        "end": len(left_context) + len(value),
    }
    text = " ".join([left_context + value + suffix, *context_words[insert_index:]])
    return {"text": text, "spans": [span] if kind else []}


def generate_synthetic_examples(
    docs: DataFrame, count: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text, spans`` from snippets of at most ``count`` documents.

    The documents with the lowest hashes are sampled, so the output is deterministic for a corpus.
    Null and empty texts produce examples without context. An empty input produces no examples.
    """
    text = sanitize_text()
    text_hash = xxhash64(text)
    start = pmod(text_hash, greatest(length(text) - _CONTEXT_CHARACTERS, lit(1))) + 1
    snippet = substr(text, start.cast("int"), lit(_CONTEXT_CHARACTERS))
    sample_df = bounded_sample(
        docs.select(text_hash.alias("lot"), snippet.alias("prose")), col("lot"), count
    )
    schema = StructType.fromDDL(
        "text string, spans array<struct<kind:string,start:int,end:int>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def generate_examples(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        snippets = [
            snippet for batch in batches for snippet in batch["prose"].to_pylist()
        ]
        seeds = range(first_seed, first_seed + count) if snippets else ()
        examples = [
            _generate_example(snippets[seed % len(snippets)], seed) for seed in seeds
        ]
        yield pa.RecordBatch.from_pylist(examples, arrow_schema)

    return materialize_as_table(
        map_batches(sample_df.coalesce(1), generate_examples, schema)
    )
