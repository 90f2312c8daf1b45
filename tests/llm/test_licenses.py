"""Tests for license detection and inheritance from parent directories.

The texts in ``license_samples`` are verbatim copies. All other files are synthetic test data.
"""

import math
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dutybook.llm.license_templates import TEMPLATES
from dutybook.llm.licenses import UNKNOWN, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tests.support import collect_multiset, create_df, collect_tuples

FILES_SCHEMA = "doc_id bigint, path string, text string"
MIT = TEMPLATES["MIT"][0]
APACHE = TEMPLATES["Apache-2.0"][0]


def sample(name: str) -> str:
    return (Path(__file__).parent / "license_samples" / f"{name}.txt").read_text(
        "utf-8"
    )


def terms(text: str) -> Counter:
    return Counter(re.findall(r"[^\W_]+", text.lower()))


LICENSES_PER_TERM = Counter(
    term for texts in TEMPLATES.values() for term in terms(" ".join(texts))
)


def unit_vector(text: str) -> dict[str, float]:
    weights = {
        term: (1 + math.log(count))
        * (1 + math.log((1 + len(TEMPLATES)) / (1 + LICENSES_PER_TERM[term])))
        for term, count in terms(text).items()
    }
    norm = math.hypot(*weights.values())
    return {term: weight / norm for term, weight in weights.items()}


def test_scores_match_brute_force_cosine_similarity(spark):
    rng = random.Random(3)
    template_texts = [text for texts in TEMPLATES.values() for text in texts]
    texts = [
        " ".join(
            [word for word in text.split() if rng.random() < fraction] + ["filler"]
        )
        for text in template_texts
        for fraction in (0.4, 0.7, 0.9)
    ]
    template_vectors = list(map(unit_vector, template_texts))
    best_scores = [
        max(
            sum(weight * template.get(term, 0) for term, weight in doc_vector.items())
            for template in template_vectors
        )
        for doc_vector in map(unit_vector, texts)
    ]
    files_df = create_df(
        spark, FILES_SCHEMA, [(doc_id, None, text) for doc_id, text in enumerate(texts)]
    )
    actual = dict(
        collect_tuples(
            scan_licenses(files_df, min_similarity=0.6), "doc_id", "similarity"
        )
    )
    assert actual == {
        doc_id: pytest.approx(score) if score >= 0.6 else None
        for doc_id, score in enumerate(best_scores)
    }
    assert None in actual.values()


def test_detects_every_template_in_middle_of_file(spark):
    body = generate_prose(random.Random(1), 2000)
    rows = [
        (
            doc_id,
            name,
            f"{body}\n\n{textwrap.indent(textwrap.fill(text, 70), '# ')}\n\n{body}",
        )
        for name, texts in TEMPLATES.items()
        for doc_id, text in enumerate(texts)
    ]
    licenses_df = scan_licenses(create_df(spark, FILES_SCHEMA, rows))
    assert collect_multiset(licenses_df, "path", "license") == collect_multiset(
        [(name, name) for _, name, _ in rows]
    )


def test_header_comment_overrides_directory_license(spark):
    def embed_license_in_comment(prefix: str, line_ending: str) -> str:
        filler = generate_prose(random.Random(2), 300)
        text = f"{filler}\n\n{sample('py4j')}\n{filler}"
        return "".join(
            f"{prefix} {line}".rstrip() + line_ending for line in text.splitlines()
        )

    headers = [(sample("six_header"), "MIT"), (sample("xxhash_header"), "BSD-2-Clause")]
    headers += [
        (embed_license_in_comment(prefix, line_ending), "BSD-3-Clause")
        for prefix in ("#", "//", " *", "--", ";;", "@REM", "dnl")
        for line_ending in ("\n", "\r\n")
    ]
    rows = [
        (doc_id, "a/source", f"{header}code")
        for doc_id, (header, _) in enumerate(headers)
    ]
    licenses_df = scan_licenses(
        create_df(spark, FILES_SCHEMA, [*rows, (-1, "a/LICENSE", APACHE)])
    )
    actual = collect_multiset(
        licenses_df.filter("doc_id >= 0"), "doc_id", "license", "inherited"
    )
    assert actual == collect_multiset(
        [(doc_id, name, False) for doc_id, (_, name) in enumerate(headers)]
    )


def test_classifies_license_file_by_full_text(spark):
    cases = [
        (sample("GPL-3"), "GPL-3.0"),
        (sample("LGPL-2.1"), "LGPL-2.1"),
        (sample("LGPL-3"), "LGPL-3.0"),
        (sample("LGPL-3") + sample("GPL-3"), "LGPL-3.0"),
        (sample("py4j"), "BSD-3-Clause"),
        (sample("zstandard"), "BSD-3-Clause"),
        (f"{sample('LGPL-2.1')}\nThe icons:\n{MIT}", "LGPL-2.1"),
    ]
    rows = [
        (doc_id, f"{doc_id}/COPYING", text) for doc_id, (text, _) in enumerate(cases)
    ]
    rows += [(doc_id, f"{doc_id}/src/main.c", "code") for doc_id in range(len(cases))]
    results = scan_licenses(create_df(spark, FILES_SCHEMA, rows)).collect()
    assert {row.path: row.license for row in results} == {
        path: cases[doc_id][1] for doc_id, path, _ in rows
    }
    assert min(row.similarity for row in results) > 0.9


@pytest.mark.usefixtures("as_on_a_cluster")
def test_inherits_from_nearest_license_file(spark):
    file_tree = {
        "a/LICENSE": (MIT, "MIT", "a/LICENSE"),
        "a/x.py": ("code", "MIT", "a/LICENSE"),
        "/a//./deep/er/x.py": (None, "MIT", "a/LICENSE"),
        "a/own.py": (f"code\n# {APACHE}\ncode", "Apache-2.0", "a/own.py"),
        "a/b/COPYING.txt": (APACHE, "Apache-2.0", "a/b/COPYING.txt"),
        "a/b/LICENSE-MIT": (MIT, "MIT", "a/b/LICENSE-MIT"),
        "a/b/c/x.py": ("", "Apache-2.0", "a/b/COPYING.txt"),
        "a/closed/licence": ("Ask us first.", UNKNOWN, "a/closed/licence"),
        "a/closed/x.py": ("code", UNKNOWN, "a/closed/licence"),
        "ab/x.py": ("code", None, None),
        "ab/licensed_users.py": (MIT, "MIT", "ab/licensed_users.py"),
        "": ("code", None, None),
    }
    rows = [(1, path, text) for path, (text, _, _) in file_tree.items()]
    rows += [rows[0], *((None, None, text) for text in EDGE_CASE_TEXTS)]
    conflicting_columns = dict.fromkeys(
        ["license", "folder", "similarity", "term"], F.lit("extra")
    )
    licenses_df = scan_licenses(
        create_df(spark, FILES_SCHEMA, rows).withColumns(conflicting_columns)
    )
    expected = [
        (path, name, stated_in, stated_in not in (None, path))
        for path, (_, name, stated_in) in file_tree.items()
    ]
    actual = collect_multiset(licenses_df, "path", "license", "stated_in", "inherited")
    assert actual == collect_multiset([*expected, (None, None, None, False)])


def test_handles_empty_input(spark):
    assert scan_licenses(create_df(spark, FILES_SCHEMA, [])).isEmpty()
