"""Tests for PII pseudonymization. All numbers, addresses and keys are synthetic."""

import ipaddress
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from platewise.llm.pseudonyms import feistel_permute, pseudonymize
from platewise.llm.queries import pseudonymized_documents
from tests.comparing import to_sorted_rows
from tests.llm.texts import make_edge_case_rows

PII_SAMPLES = {
    "email": ["Jo.doe+shop@mail3.example.org", "a@b.io"],
    "access_key": ["AKIA" + "EXAMPLE2EXAMPLE7", "AKIA" + "EXAMPLEXEXAMPLEX"],
    "hex_token": ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "ip_address": ["192.0.2.17", "255.255.10.0"],
    "date": [
        "2024-02-29",
        "29.02.2024",
        "02/29/2024",
        "2024/02/29",
        "1900-01-01",
        "2099-12-31",
    ],
    "social_security_number": ["078-05-1120", "667-01-0001"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "+442079460958"],
}
INVALID_PII = (
    "4111111111111112 DE00370400440532013000 256.1.1.1 1.2.3.4.5 01.2.3.4 2023-02-29 1899-12-31 99.99.9999 "
    "666-05-1120 078-00-1120 version 2.0 costs 1,299.50 x4111111111111111 @home 12345678901234567890123"
)


@pytest.fixture
def rewrite(docs_of):
    return lambda texts, secret="one": [
        text
        for _, text in to_sorted_rows(
            pseudonymize(docs_of(list(enumerate(texts))), secret), "doc_id", "text"
        )
    ]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def test_feistel_network_permutes_entire_mixed_radix_domain(spark):
    id_col = F.col("id")
    digits = F.array(id_col % 7, F.floor(id_col / 7) % 10, F.floor(id_col / 70))
    pairs = (
        spark.range(210)
        .select(digits, feistel_permute(digits, F.lit([7, 10, 3]), "key"))
        .collect()
    )
    assert sorted(permuted for _, permuted in pairs) == sorted(
        original for original, _ in pairs
    )
    assert sum(original == permuted for original, permuted in pairs) < 8


def test_pseudonyms_are_valid_format_preserving_and_consistent(docs_of):
    samples = [
        (kind, value) for kind, values in PII_SAMPLES.items() for value in values
    ]
    docs = docs_of(
        [
            (doc_id, f"é {value}, again ({value})")
            for doc_id, (_, value) in enumerate(samples)
        ]
    )
    pseudonyms = {}
    results = to_sorted_rows(pseudonymize(docs, "one"), "doc_id", "text", "replaced")
    for (kind, value), (_, text, replacements) in zip(samples, results):
        assert [replacement["kind"] for replacement in replacements] == [
            kind,
            kind,
        ], value
        pseudonyms[value] = replacements[0]["pseudonym"]
        assert (
            text == f"é {pseudonyms[value]}, again ({pseudonyms[value]})"
            and pseudonyms[value] != value
        )
        assert re.sub("[0-9A-Za-z]", "x", pseudonyms[value]) == re.sub(
            "[0-9A-Za-z]", "x", value
        )

    for card in PII_SAMPLES["card"]:
        luhn_terms = (
            int(digit) * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(pseudonyms[card])))
        )
        assert sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    for iban in (
        pseudonyms[original].replace(" ", "") for original in PII_SAMPLES["iban"]
    ):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert all(
        ipaddress.ip_address(pseudonyms[address])
        for address in PII_SAMPLES["ip_address"]
    )
    assert not any(
        re.search("^(000|666|9)|-00-|-0000", pseudonyms[ssn])
        for ssn in PII_SAMPLES["social_security_number"]
    )
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%Y/%m/%d"]
    assert (
        len(
            {
                datetime.strptime(pseudonyms[date], fmt)
                for date, fmt in zip(PII_SAMPLES["date"], date_formats)
            }
        )
        == 1
    )
    assert pseudonyms["4111111111111111"] == extract_digits(
        pseudonyms["4111 1111 1111 1111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202-555-0143"]
    )
    assert extract_digits(pseudonyms["+44 20 7946 0958"]) == extract_digits(
        pseudonyms["+442079460958"]
    )
    assert (
        pseudonyms["0123456789ABCDEF" * 2] == pseudonyms["0123456789abcdef" * 2].upper()
    )


def test_date_pseudonym_is_consistent_across_formats(rewrite):
    date_formats = {
        "1985-03-25": "%Y-%m-%d",
        "25/03/1985": "%d/%m/%Y",
        "25-03-1985": "%d-%m-%Y",
        "03-25-1985": "%m-%d-%Y",
        "3/25/1985": "%m/%d/%Y",
        "25/3/1985": "%d/%m/%Y",
        "25.3.1985": "%d.%m.%Y",
        "March 25, 1985": "%B %d, %Y",
        "25 March 1985": "%d %B %Y",
        "Mar 25, 1985": "%b %d, %Y",
        "25 Mar 1985": "%d %b %Y",
    }
    invalid_dates = "February 30, 1985 or 31 Apr 1985 or 13/13/1985 or March 1985 or 25 Marches 1985"
    *texts, invalid_output = rewrite(
        [*(f"born {date}." for date in date_formats), invalid_dates]
    )
    [date] = {
        datetime.strptime(text, f"born {fmt}.")
        for text, fmt in zip(texts, date_formats.values())
    }
    assert date != datetime(1985, 3, 25) and invalid_output == invalid_dates


def test_accented_email_is_fully_replaced(rewrite):
    lowercase, uppercase = rewrite(
        ["à josé.garcía@münchen.example.org", "À JOSÉ.GARCÍA@MÜNCHEN.EXAMPLE.ORG"]
    )
    assert re.fullmatch(
        r"à \w{4}\.\w{6}@\w{7}\.\w{7}\.org", lowercase
    ) and not re.search("jos|garc|nchen", lowercase)
    assert uppercase == lowercase.upper()


def test_pseudonyms_are_collision_free_and_depend_on_secret(rewrite):
    addresses = [
        f"{a}.{b}.{c}.0" for a in range(10) for b in range(10) for c in range(10)
    ]
    [first], [second] = (
        rewrite([" ".join(addresses)], secret) for secret in ("one", "two")
    )
    assert len(set(first.split())) == 1000 and first != second


def test_invalid_pii_is_unchanged_even_next_to_valid_pii(rewrite):
    invalid_only, mixed = rewrite([INVALID_PII, f"192.0.2.17 {INVALID_PII} 192.0.2.17"])
    assert (
        invalid_only == INVALID_PII
        and mixed[11:-11] == INVALID_PII
        and mixed[:10] == mixed[-10:] != "192.0.2.17"
    )


def test_preserves_edge_case_rows_and_extra_columns(docs_of):
    docs = docs_of(
        [*make_edge_case_rows(), (1, "1" * 50_000), (2, "a." * 30_000 + "@")]
    )
    result_df = pseudonymize(docs.withColumn("replaced", F.lit("extra")), "one")
    assert to_sorted_rows(result_df) == [(*row, []) for row in to_sorted_rows(docs)]
    assert pseudonymize(docs_of([]), "one").isEmpty()


def test_replaces_sample_corpus_pii_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    result_df = pseudonymized_documents(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange|RDD", capsys.readouterr().out)
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|AKIA\w{16}"
    )
    originals = to_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    for (_, before), (_, after, count) in zip(
        originals,
        to_sorted_rows(result_df, "doc_id", "text", "n_replaced"),
        strict=True,
    ):
        assert (before == after) == (count == 0) and len(before) == len(after)
        assert not any(value in after for value in pii_pattern.findall(before))
