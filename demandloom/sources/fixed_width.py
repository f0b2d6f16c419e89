"""Parsing of fixed-width text files: the factory calendar and the plant reference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Layout = Mapping[str, tuple[int, int]]

# Factory calendar fields as (start, length), using 1-based character positions.
CALENDAR_LAYOUT: Layout = {
    "werk": (1, 2),
    "datum": (4, 10),
    "tag_im_jahr": (15, 3),
    "woche_im_jahr": (19, 2),
    "tag_in_woche": (22, 2),
    "periode": (25, 2),
    "at_in_periode": (28, 2),
    "woche_in_periode": (31, 2),
    "at_in_woche": (34, 1),
    "tma": (38, 3),
    "anzahl_schichten": (45, 2),
    "fruehschicht": (48, 2),
    "spaetschicht": (51, 2),
    "nachtschicht": (54, 2),
    "anliefertag": (57, 1),
    "periode_jahr": (61, 2),
}

# Plant reference fields, in the same format.
PLANT_REFERENCE_LAYOUT: Layout = {
    "kartenart": (1, 2),
    "beschreibung": (4, 30),
    "tgn_sis_werk": (35, 2),
    "tgn_tma": (38, 4),
    "tgn_dispowerk": (43, 2),
    "pr_nummer": (46, 15),
    "tgn_auftragsart": (62, 2),
    "fsd_werk": (65, 2),
    "fsd_verwendung": (68, 1),
    "fabrikkalenderwerk": (71, 3),
    "fti_tgn_segment": (74, 2),
    "prisma_gruppierung": (77, 2),
}


def parse_fixed_width(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse each ``raw_line`` into columns without trimming. Fields past the end of the line are empty strings."""
    fields = [
        f"substring(raw_line, {start}, {length}) AS `{name}`"
        for name, (start, length) in layout.items()
    ]
    return lines_df.selectExpr(*fields)


def read_fixed_width(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a UTF-8 fixed-width file, or a directory of them, into one parsed row per line."""
    return parse_fixed_width(spark.read.text(path).toDF("raw_line"), layout)
