"""Defaults shared by the jobs.

The vault's own names are Cyrillic; they are kept here as the vault stores them.
"""

# Run timestamp (wall clock, no zone) the scheduled jobs report at unless a caller passes
# another one; it is the moment the shipped vault extracts were taken.
RUN_AS_OF = "2026-10-01 09:00:00"

# Days a file may stay in correction before it counts as overdue.
GRACE_DAYS = 1

# Name of the live folder whose children are the projects.
PROJECTS_ANCHOR = "Проекты"

# Attribute that holds a document's designer ("developed by"), the checker and the title.
DESIGNER_ATTRIBUTE = "п_Разраб"
CHECKER_ATTRIBUTE = "п_Пров"
TITLE_ATTRIBUTE = "п_Наименование"

# Fragment of the workflow status names that mean "correction".
CORRECTION_STATUS = "%Корректировка%"

# File-name patterns (LIKE syntax) the overdue report leaves out: designations behind a
# caret, element files, sheet files and copies behind a caret.
CORRECTION_EXCLUSIONS = ("%^ИГТ.%", "Элемент%", "Sheet%", "%^Копия%")

# Companion documents must not carry a caret anywhere in their name.
COMPANION_EXCLUSIONS = ("%^%",)

# A sample designation; its length (21) is the length of every designation prefix.
SAMPLE_DESIGNATION = "ИГТ.123456.789.01.123"
DESIGNATION_LENGTH = len(SAMPLE_DESIGNATION)

# The form of a designation. Letters compare case-insensitively.
DESIGNATION_TEMPLATE = r"ИГТ\.[0-9]{6}\.[0-9]{3}\.[0-9]{2}\.[0-9]{3}"

# Companion documents: a designation, the document code И1 (И10, И12 ... also fit),
# any text, and the .docx extension.
COMPANION_TEMPLATE = DESIGNATION_TEMPLATE + r"И1.*\.docx"

# What follows the designation in an assembly drawing's name, in LIKE syntax and as the
# equivalent regular expression.
DRAWING_SUFFIX = "СБ%.slddrw"
DRAWING_SUFFIX_REGEX = r"СБ.*\.slddrw"

# Staging widths of the outdated-drawings report, in characters.
STAGING_WIDTHS = {
    "filename": 255,
    "project_name": 255,
    "designer": 100,
    "drawing_pattern": 255,
}


def cluster_conf(input_bytes: int, partition_bytes: int = 256 << 20, broadcast_bytes: int = 64 << 20) -> dict[str, str]:
    """Spark settings for running the jobs over a vault of about ``input_bytes`` on disk.

    Adaptive execution re-plans joins from measured sizes, coalesces small shuffle
    partitions to about ``partition_bytes`` and splits skewed ones. The initial number of
    shuffle partitions gives one per ``partition_bytes`` of input (the jobs aggregate
    before they shuffle, so they shuffle less than they read), and at least 200. Sides measured under ``broadcast_bytes``
    (folders, statuses, the project level) are broadcast.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }
