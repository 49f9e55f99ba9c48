"""Schemas for the XML responses of the taxonomy service, parsed with ``from_xml``.

``from_xml`` runs in the JVM, accepts a DOCTYPE line, and with an explicit schema keeps
ids as text and gives null for a missing child, so fields never shift between records.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, _S) for n in names])


EINFO_FIELD = _struct("Name", "FullName", "Description", "TermCount", "IsDate", "IsNumerical",
                      "SingleToken", "Hierarchy", "IsHidden")
EINFO_LINK = _struct("Name", "Menu", "Description", "DbTo")

EINFO_SCHEMA = T.StructType([
    T.StructField("DbInfo", T.StructType([
        T.StructField("DbName", _S),
        T.StructField("FieldList", T.StructType([T.StructField("Field", T.ArrayType(EINFO_FIELD))])),
        T.StructField("LinkList", T.StructType([T.StructField("Link", T.ArrayType(EINFO_LINK))])),
    ])),
])

EGQUERY_SCHEMA = T.StructType([
    T.StructField("Term", _S),
    T.StructField("eGQueryResult", T.StructType([
        T.StructField("ResultItem", T.ArrayType(_struct("DbName", "MenuName", "Count", "Status"))),
    ])),
])

TAXON_SCHEMA = T.StructType([
    T.StructField("Taxon", T.StructType([
        *[T.StructField(n, _S) for n in ["TaxId", "ScientificName", "ParentTaxId", "Rank", "Division",
                                         "Lineage", "CreateDate", "UpdateDate", "PubDate"]],
        T.StructField("GeneticCode", _struct("GCId", "GCName")),
        T.StructField("MitoGeneticCode", _struct("MGCId", "MGCName")),
        T.StructField("OtherNames", T.StructType([
            T.StructField("Synonym", T.ArrayType(_S)),
            T.StructField("EquivalentName", T.ArrayType(_S)),
        ])),
        T.StructField("LineageEx", T.StructType([
            T.StructField("Taxon", T.ArrayType(_struct("TaxId", "ScientificName", "Rank"))),
        ])),
    ])),
])
