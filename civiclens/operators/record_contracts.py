"""Declared raw record types and their validation.

A record contract lists fields with a kind (text, integer, money, date,
timestamp, URL, enumeration or list) and whether the field is required. A
required field must be present (an empty string counts as present); any
present value must read as its kind, so a bad optional value fails the
record too; fields the record has beyond the contract are ignored. A list
may declare the fields of its items, and one bad item fails the record. Text
values are read with explicit formats through the ``try_`` functions, so
"present but unreadable" and "absent" stay apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from civiclens.functions.numbers import parse_number
from civiclens.functions.text import strip_ws
from civiclens.operators.quality import HTTP_URL, reasons


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "text"          # text, int, money, date, timestamp, url, enum, list
    required: bool = False
    values: tuple[str, ...] = ()
    items: tuple[Field, ...] = ()   # of a list of records; without them the items are texts, none of them null


def _bad_item(item: Column, item_type: DataType, fields: Sequence[Field]) -> Column:
    """Whether an item of a list lacks a required field or has an unreadable one."""
    if not fields:
        return item.isNull()
    types = {f.name: f.dataType for f in item_type.fields} if isinstance(item_type, StructType) else {}
    bad = item.isNull()
    for f in fields:
        if f.name not in types:
            bad = bad | F.lit(f.required)
            continue
        value = item[f.name]
        readable = F.coalesce(_readable(value, f, types[f.name]), F.lit(False))
        bad = bad | F.when(value.isNull(), F.lit(f.required)).otherwise(~readable)
    return bad


def _readable(c: Column, f: Field, data_type: DataType) -> Column:
    is_text = isinstance(data_type, StringType)
    if f.kind == "list":
        if not isinstance(data_type, ArrayType):
            return F.lit(False)
        return ~F.exists(c, lambda item: _bad_item(item, data_type.elementType, f.items))
    if f.kind == "enum":
        return strip_ws(c).isin(*f.values)
    if f.kind == "url":
        return c.rlike(HTTP_URL)
    if not is_text:
        return F.lit(True)
    if f.kind == "int":
        return strip_ws(c).try_cast("bigint").isNotNull()
    if f.kind == "money":
        return parse_number(c, "auto").isNotNull()
    if f.kind == "date":
        return F.try_to_date(strip_ws(c), "yyyy-MM-dd").isNotNull()
    if f.kind == "timestamp":
        return F.try_to_timestamp(strip_ws(c)).isNotNull()
    return F.lit(True)


def contract_checks(df: DataFrame, fields: Sequence[Field]) -> list[tuple[Column, str]]:
    """(failed, label) per rule: ``missing:<field>`` and ``bad:<field>``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for f in fields:
        if f.name not in types:
            if f.required:
                checks.append((F.lit(True), f"missing:{f.name}"))
            continue
        c = F.col(f.name)
        if f.required:
            checks.append((c.isNull(), f"missing:{f.name}"))
        checks.append((c.isNotNull() & ~F.coalesce(_readable(c, f, types[f.name]), F.lit(False)), f"bad:{f.name}"))
    return checks


def enforce_contract(df: DataFrame, fields: Sequence[Field]) -> tuple[DataFrame, DataFrame]:
    """``(valid, errors)``: rows meeting the contract, and the others with
    ``reason``, the failed rules joined by '; '."""
    r = df.withColumn("reason", reasons(*contract_checks(df, fields)))
    return r.filter(F.col("reason").isNull()).drop("reason"), r.filter(F.col("reason").isNotNull())


CHAMBER_VOTES = ("Sim", "Não", "Abstenção", "Ausente", "Obstrução")
SENATE_VOTES = CHAMBER_VOTES[:4] + ("P-NRV", "Votou")

# The raw record types the source tables hold, by table and source.
CONTRACTS: dict[str, list[Field]] = {
    "legislators/camara": [
        Field("legislator_id", "int", True), Field("nome", required=True), Field("nome_civil"), Field("cpf"),
        Field("sigla_partido", required=True), Field("sigla_uf", required=True), Field("id_legislatura", "int"),
        Field("url_foto", "url"), Field("email"), Field("data_nascimento", "date"),
        Field("sexo", "enum", values=("M", "F"))],
    "legislators/senado": [
        Field("legislator_id", "int", True), Field("nome", required=True), Field("nome_civil"),
        Field("sexo", "enum", values=("Masculino", "Feminino")), Field("sigla_partido", required=True),
        Field("sigla_uf", required=True), Field("url_foto", "url"), Field("email"),
        Field("mandato_inicio", "date"), Field("mandato_fim", "date")],
    "votes/camara": [
        Field("id_votacao", required=True), Field("data", "timestamp", True), Field("descricao", required=True),
        Field("id_proposicao", "int"), Field("legislator_id", "int", True),
        Field("voto", "enum", True, CHAMBER_VOTES)],
    "votes/senado": [
        Field("id_votacao", required=True), Field("data", "timestamp", True), Field("descricao", required=True),
        Field("legislator_id", "int", True), Field("voto", "enum", True, SENATE_VOTES)],
    "expenses/camara": [
        Field("legislator_id", "int", True), Field("ano", "int", True), Field("mes", "int", True),
        Field("tipo_despesa", required=True), Field("valor_documento", "money"),
        Field("valor_liquido", "money", True), Field("valor_glosa", "money"), Field("cnpj_cpf_fornecedor"),
        Field("nome_fornecedor"), Field("numero_documento"), Field("url_documento", "url")],
    "expenses/senado": [
        Field("legislator_id", "int", True), Field("ano", "int", True), Field("mes", "int", True),
        Field("tipo_despesa", required=True), Field("valor_liquido", "money", True), Field("cnpj_cpf_fornecedor"),
        Field("nome_fornecedor"), Field("numero_documento")],
    "contracts": [
        Field("numero", required=True), Field("orgao", required=True), Field("objeto"),
        Field("valor", "money", True), Field("data_assinatura", "date", True), Field("data_fim_vigencia", "date"),
        Field("cnpj_contratado"), Field("nome_contratado"), Field("modalidade_licitacao")],
}

# Lawsuits as the court crawl lands them, with their litigants.
LAWSUITS = [
    Field("numero_cnj", required=True), Field("classe", required=True), Field("assuntos", "list"), Field("tribunal", required=True),
    Field("vara"), Field("data_ajuizamento", "date"), Field("situacao"), Field("valor_causa", "money"),
    Field("partes", "list", items=(Field("nome", required=True), Field("cpf_cnpj"),
                                   Field("tipo", "enum", True, ("Autor", "Reu", "Terceiro"))))]
