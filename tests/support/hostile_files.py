"""Synthetic, deliberately malformed downloads covering every error the loaders handle."""

import random
import warnings
import zipfile

from tests.support.files import (
    REPORT_HEADER,
    REVENUE_HEADER,
    TAX_HEADER,
    make_zip_archive,
    day,
    make_download_rows,
    lines,
)


def make_malformed_tax_files():
    valid_csv = lines(TAX_HEADER, "1;Alfa;Ranna;1 234,56")
    amounts = [
        "1\xa0000,005",
        "-0,005",
        " ",
        "NA",
        "N A",
        "NULL",
        "null",
        "1.234,56",
        "1e3",
        "+1",
        ",5",
        "5,",
        "١٢",
    ]
    amounts += ["9" * 15 + ",999", "9" * 16, "0," + "4" * 50, '"7\n"']
    files = {
        "tasutud_maksud_2023_i_kvartal.csv": lines(
            TAX_HEADER, *(f"007;Beeta;Ranna;{amount}" for amount in amounts)
        ),
        "tasutud_maksud_2023_ii.csv": (
            b'\xef\xbb\xbf"Kaive";;Nimi;Nimi;Maakond;Registrikood\r\n\r\n5;x;"a ""b"";\r\nc";no;"";2\r\n6'
        ),
        "tasutud_maksud_2023_III_x y.csv": lines(
            "", TAX_HEADER, '3;O"U;"Ranna"x;1', '""', ";;;"
        )
        + b"4;O\xdc;Ranna;2\r",
        "tasutud_maksud_2023_.csv": valid_csv,
        "tasutud_maksud_2022_4_header_only.csv": TAX_HEADER.encode(),
        "tasutud_maksud_2022_i_empty.csv": b"",
        "tasutud_maksud_2022_i_too_wide.csv": valid_csv + lines("2;Beeta;Ranna;1;"),
        "tasutud_maksud_2022_i_open_quote.csv": valid_csv + lines('2;"Beeta;Ranna;1'),
        "tasutud_maksud_2022_i_open_header.csv": lines(TAX_HEADER + ';"x'),
        "tasutud_maksud_2022_i_lacking.csv": lines(
            "Registrikood;nimi;Maakond ;Kaive", "1;2;3;4;5"
        ),
        "tasutud_maksud_2023.csv": valid_csv,
        "tasutud_maksud_23_i.csv": valid_csv,
        "tasutud_maksud_2023_i.CSV": valid_csv,
        "tasutud_maksud_2023_i.csv?v=2": valid_csv,
    }
    rng = random.Random(3)
    fragments = [
        '"',
        '"',
        '""',
        ";",
        ";",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "1",
        ",5",
        " ",
        "õ",
    ]
    for index in range(300):
        random_body = "".join(rng.choices(fragments, k=rng.randrange(25)))
        files[f"tasutud_maksud_2021_i_{index}.csv"] = (
            f"Kaive;Nimi;Maakond;Registrikood;x;y\n{random_body}".encode()
        )
    return [
        *make_download_rows(files),
        (
            1003,
            "tasutud_maksud_2020_i_resent.csv",
            day(1),
            lines(TAX_HEADER, "1;Oldest;Ranna;1"),
        ),
        (
            1001,
            "tasutud_maksud_2020_i_resent.csv",
            day(5),
            lines(TAX_HEADER, "1;Tied;Ranna;2"),
        ),
        (
            1002,
            "tasutud_maksud_2020_i_resent.csv",
            day(5),
            lines(TAX_HEADER, "1;Latest;Ranna;3"),
        ),
        (
            1004,
            "tasutud_maksud_2019_i_spoilt.csv",
            day(1),
            valid_csv + lines("2;Beeta;Ranna;?"),
        ),
        (1005, "tasutud_maksud_2019_i_spoilt.csv", day(9), b"<html>503</html>"),
    ]


def make_malformed_archives():
    revenue_csv = lines(
        REVENUE_HEADER,
        "1;01111;10.005;jah",
        "1;62011 ;NA;ei",
        "2;;1,5;",
        "2;62011; 1;ei",
        "3",
        "NA;NULL;-7;Jah",
    )
    reports_csv = lines(
        "period_end;report_id;emtak;registrikood;Jaotatud müügitulu;aruandeaast",
        "31.12.2023;1;x;007;not read;2023.0",
        "2024-02-29;2;;2;;NULL",
        "29.02.2023;3;;2;;23",
        "1.6.2023;4;;2;;2023.00",
        "2023-12-31 00:00;5;;2;;2023",
        "31.12.0000;6;;2;;2023",
        "10.10.1582;NA;;2;;2023",
    )
    uncompressed_zip = make_zip_archive(
        ("first.csv", revenue_csv),
        ("second.txt", b"intact"),
        compression=zipfile.ZIP_STORED,
    )
    with warnings.catch_warnings(action="ignore"):
        multi_member_zip = make_zip_archive(
            ("tulu.csv", revenue_csv),
            ("vana/", b""),
            ("vana/märkus.txt", b""),
            ("tulu.csv", b"again"),
        )
    files = {
        "a_EMTAK.zip": multi_member_zip,
        "a_yldandmed.zip": make_zip_archive(("a.csv", reports_csv)),
        "yldandmed_EMTAK.zip": make_zip_archive(("a.csv", lines(REPORT_HEADER))),
        "cut_EMTAK.zip": multi_member_zip[:-30],
        "none_EMTAK.zip": make_zip_archive(),
        "folder_first_EMTAK.zip": make_zip_archive(
            ("data/", b""), ("data/a.csv", revenue_csv)
        ),
        "first_corrupt_EMTAK.zip": uncompressed_zip.replace(b"report_id", b"REPORT_ID"),
        "second_corrupt_EMTAK.zip": uncompressed_zip.replace(b"intact", b"broken"),
        "wide_EMTAK.zip": make_zip_archive(("a.csv", revenue_csv + lines("1;2;3;4;5"))),
        "latin_EMTAK.zip": make_zip_archive(
            ("a.csv", revenue_csv.decode().encode("latin-1"))
        ),
        "a_EMTAK.ZIP": multi_member_zip,
        "a_emtak.zip": multi_member_zip,
    }
    return [
        *make_download_rows(files),
        (1001, "a_EMTAK.zip", day(0), make_zip_archive(("old.csv", revenue_csv))),
    ]
