"""Column layouts of the claim layers.

Column names are the source system's. The landing (source and bronze) layer keeps the
source's 49 columns in source order with typed values; the silver layer keeps text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 49 source / bronze columns in source order, with their bronze types.
LINE_COLUMNS: list[tuple[str, str]] = [
    ("DT_CARGA", "string"),
    ("DT_ALTERACAO", "timestamp"),
    ("ID_TRANSACAO", "bigint"),
    ("DT_TRANSACAO", "timestamp"),
    ("ID_STATUS_TRANSACAO", "bigint"),
    ("STATUS", "string"),
    ("CD_UNIMED_ORIGEM", "bigint"),
    ("UNIMED_ORIGEM", "string"),
    ("CD_UNIMED_DESTINO", "bigint"),
    ("UNIMED_DESTINO", "string"),
    ("CD_UNIMED_BENEFICIARIO", "bigint"),
    ("ID_BENEFICIARIO", "string"),
    ("COD_BENEFICIARIO", "string"),
    ("FG_RECEM_NATO", "string"),
    ("TIPO_PACIENTE", "bigint"),
    ("NOME_CONTRATADO_EXECUTANTE", "string"),
    ("CNES_CONTRATADO_EXECUTANTE", "string"),
    ("CNPJ_CONTRATADO_EXECUTANTE", "bigint"),
    ("TIPO_PRESTADOR", "string"),
    ("FG_RECURSO_PROPRIO", "string"),
    ("NOME_PROFISSIONAL_EXECUTANTE", "string"),
    ("SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "string"),
    ("NR_CONSELHO_PROFISSIONAL_EXECUTANTE", "string"),
    ("SG_UF_PROFISSIONAL_EXECUTANTE", "bigint"),
    ("CD_CBO_PROFISSIONAL_EXECUTANTE", "bigint"),
    ("TIPO_CONSULTA", "bigint"),
    ("TIPO_ACIDENTE", "string"),
    ("NOME_PROFISSIONAL_SOLICITANTE", "string"),
    ("SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "string"),
    ("NR_CONSELHO_PROFISSIONAL_SOLICITANTE", "string"),
    ("SG_UF_PROFISSIONAL_SOLICITANTE", "bigint"),
    ("CD_CBO_PROFISSIONAL_SOLICITANTE", "bigint"),
    ("CD_TECNICA_UTILIZADA", "string"),
    ("TIPO_PARTICIPACAO", "string"),
    ("TIPO_ATENDIMENTO", "string"),
    ("CD_CARATER_ATENDIMENTO", "bigint"),
    ("TIPO_ENCERRAMENTO", "string"),
    ("DT_EXECUCAO", "timestamp"),
    ("DT_ATENDIMENTO", "timestamp"),
    ("NR_SEQ_ITEM", "bigint"),
    ("CD_ITEM_UNICO", "string"),
    ("TIPO_TABELA", "bigint"),
    ("CD_SERVICO", "string"),
    ("TP_GUIA", "string"),
    ("TIPO_INTERNACAO", "bigint"),
    ("TIPO_REGIME_INTERNACAO", "string"),
    ("CD_CID", "string"),
    ("NR_GUIATISSPRESTADOR", "string"),
    ("CHAVE_NOTA", "string"),
]
LINE_NAMES: list[str] = [name for name, _ in LINE_COLUMNS]
LINE_TYPES: dict[str, str] = dict(LINE_COLUMNS)

CLAIM_KEY = "CHAVE_NOTA"
LINE_NUMBER = "NR_SEQ_ITEM"
LINE_KEY: list[str] = [CLAIM_KEY, LINE_NUMBER]
MEMBER_CARD = "COD_BENEFICIARIO"
LOAD_TIME = "DT_CARGA"
CHANGE_TIME = "DT_ALTERACAO"
SERVICE_TIME = "DT_ATENDIMENTO"

# The 31 claim-level facts, in silver header order.
HEADER_FACTS: list[str] = [
    "DT_TRANSACAO",
    "STATUS",
    "CD_UNIMED_ORIGEM",
    "COD_BENEFICIARIO",
    "NOME_PROFISSIONAL_EXECUTANTE",
    "SG_CONSELHO_PROFISSIONAL_EXECUTANTE",
    "NR_CONSELHO_PROFISSIONAL_EXECUTANTE",
    "SG_UF_PROFISSIONAL_EXECUTANTE",
    "CD_CBO_PROFISSIONAL_EXECUTANTE",
    "TP_GUIA",
    "CD_UNIMED_DESTINO",
    "FG_RECEM_NATO",
    "TIPO_PACIENTE",
    "TIPO_PRESTADOR",
    "FG_RECURSO_PROPRIO",
    "TIPO_CONSULTA",
    "TIPO_ACIDENTE",
    "NOME_PROFISSIONAL_SOLICITANTE",
    "SG_CONSELHO_PROFISSIONAL_SOLICITANTE",
    "NR_CONSELHO_PROFISSIONAL_SOLICITANTE",
    "SG_UF_PROFISSIONAL_SOLICITANTE",
    "CD_CBO_PROFISSIONAL_SOLICITANTE",
    "CD_TECNICA_UTILIZADA",
    "TIPO_PARTICIPACAO",
    "CD_CARATER_ATENDIMENTO",
    "TIPO_ENCERRAMENTO",
    "TIPO_TABELA",
    "TIPO_INTERNACAO",
    "TIPO_REGIME_INTERNACAO",
    "CD_CID",
    "NR_GUIATISSPRESTADOR",
]

# Item facts in silver item order (the line number is stored last, as a bigint).
ITEM_FACTS: list[str] = [
    "NOME_CONTRATADO_EXECUTANTE",
    "CD_SERVICO",
    "CNPJ_CONTRATADO_EXECUTANTE",
    "DT_ATENDIMENTO",
    "TIPO_ATENDIMENTO",
]
# Item columns of the bronze item projection, in projection order.
ITEM_PROJECTION: list[str] = [
    "CHAVE_NOTA",
    "NR_SEQ_ITEM",
    "NOME_CONTRATADO_EXECUTANTE",
    "CNPJ_CONTRATADO_EXECUTANTE",
    "CD_SERVICO",
    "DT_ATENDIMENTO",
    "TIPO_ATENDIMENTO",
]

STATUS = "processStatus"
CREATED = "dateCreated"
UPDATED = "lastUpdated"
REOPENED = "reopenedAt"
CONTROL: list[str] = [STATUS, CREATED, UPDATED]

HEADER_COLUMNS: list[str] = [CLAIM_KEY, *CONTROL, *HEADER_FACTS, REOPENED]
ITEM_COLUMNS: list[str] = [CLAIM_KEY, *CONTROL, *ITEM_FACTS, LINE_NUMBER]

PENDING = "Pending"
PROCESSING = "Processing"
PROCESSED = "Processed"
FAILED = "Failed"

LOG_COLUMNS: list[tuple[str, str]] = [
    ("queryStartDate", "timestamp"),
    ("queryEndDate", "timestamp"),
    ("data_count", "bigint"),
    ("exception", "string"),
    ("mode", "string"),
    ("outcome", "string"),
]
LOG_NAMES: list[str] = [name for name, _ in LOG_COLUMNS]


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def line_schema() -> T.StructType:
    return T.StructType.fromDDL(ddl(LINE_COLUMNS))


def header_schema() -> T.StructType:
    cols = [(c, "string") for c in HEADER_COLUMNS[:-1]] + [(REOPENED, "timestamp")]
    return T.StructType.fromDDL(ddl(cols))


def item_schema() -> T.StructType:
    cols = [(c, "string") for c in ITEM_COLUMNS[:-1]] + [(LINE_NUMBER, "bigint")]
    return T.StructType.fromDDL(ddl(cols))


def log_schema() -> T.StructType:
    return T.StructType.fromDDL(ddl(LOG_COLUMNS))


# One status change of a claim's rows. part is 'header' or 'item', or NULL for both; from_status NULL
# stands for any other status. step orders the changes of one job; reopens renews reopenedAt.
STATUS_LOG_COLUMNS: list[tuple[str, str]] = [
    ("CHAVE_NOTA", "string"),
    ("part", "string"),
    ("step", "int"),
    ("from_status", "string"),
    ("to_status", "string"),
    ("changed_at", "timestamp"),
    ("reopens", "boolean"),
    ("cause", "string"),
]


def status_log_schema() -> T.StructType:
    return T.StructType.fromDDL(ddl(STATUS_LOG_COLUMNS))


OUTBOX_COLUMNS: list[tuple[str, str]] = [
    ("messageId", "string"),
    ("batchId", "string"),
    ("fileName", "string"),
    ("createdSource", "string"),
    ("jsonObject", "string"),
    ("retries", "int"),
    ("status", "string"),
    ("additionalInfo", "struct<resourceType:string>"),
    ("dateCreated", "timestamp"),
    ("lastUpdated", "timestamp"),
]


def outbox_schema() -> T.StructType:
    return T.StructType.fromDDL(ddl(OUTBOX_COLUMNS))


def document_schema() -> T.StructType:
    return T.StructType.fromDDL("CHAVE_NOTA string, document string")
