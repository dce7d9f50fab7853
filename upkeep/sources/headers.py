"""Column names as the maintenance system and its workbooks write them, and ours.

Headers are compared after ``normalize_headers`` (trimmed, lower-case, blanks as '_'),
so ``TIEMPO_REPARACION_(MIN)`` and `` Tiempo Reparacion (min)`` both match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Source header -> our column, per table.
SOURCE_HEADERS = {
    "failure_log": {
        "mes": "month_name",
        "area": "area",
        "comedor": "site",
        "tipo_de_falla": "failure_type",
        "tiempo_reparacion_(min)": "repair_min",
        "descripcion": "description",
        "responsable": "owner",
        "tecnico": "technician",
    },
    "work_orders": {
        "pcon_location": "location_code",
        "scheduled_finish": "scheduled_finish",
    },
    "tickets": {
        "numero_cm": "ticket_no",
        "refaccion_solicitada": "part",
        "cantidad": "quantity",
        "fecha_inicio": "opened_on",
        "fecha_cierre": "closed_on",
        "estatus": "status",
        "responsable": "owner",
    },
}


def english_headers(df: DataFrame, table: str) -> DataFrame:
    """Rename the source system's headers of ``table`` to this library's names.

    Columns already named as here, and unknown columns, are left as they are.
    """
    mapping = SOURCE_HEADERS.get(table, {})
    taken = set(df.columns)
    renamed = []
    for c in df.columns:
        new = mapping.get(c, c)
        renamed.append(new if new == c or new not in taken else c)
    return df.toDF(*renamed)
