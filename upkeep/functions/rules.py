"""Classification rules held as data, so callers can pass their own."""

from __future__ import annotations

# Area of a location code: the first code contained in the upper-cased location wins;
# anything else, null included, is the default area.
AREA_RULES = [
    ("IFSI", "SCI"),
    ("IFCO", "COMEDORES"),
    ("IFDE", "DESASOLVE"),
    ("IFTE", "TECHOS"),
    ("IFFA", "CONSERVACION"),
]
DEFAULT_AREA = "VIAS"

# Part category of a free-text request. Each rule is (category, keyword groups): the text,
# upper-cased, must contain at least one keyword of every group. The first rule that
# matches wins. Matching is accent-sensitive; "BAÃ\u0091OS" is "BAÑOS" as UTF-8 bytes
# decoded as Latin-1, the form found in history uploads. One label is lower-case.
DESCRIPTION_RULES = [
    ("ASIENTOS WC", [["WC", "BAÃ\u0091OS"], ["ASIENTO", "TAPA", "TAZA"]]),
    ("FLUXÓMETROS", [["FLUXOMETRO", "FLUXÓMETRO"]]),
    ("PLAFONES", [["PLAFON", "PLAFÓN"]]),
    ("VALVULAS", [["VALVULA", "VÁLVULA"]]),
    ("BATERIAS", [["BATERIA", "PILA"]]),
    ("CORTINAS", [["CORTINA"]]),
    ("REFACCIONES PARA REFRIGERADOR", [["REFRIGERADOR"]]),
    ("MANGUERAS", [["MANGUERA"]]),
    ("BOTONES DE FLUXOMETRO", [["BOTON", "BOTÓN"]]),
    ("SELENOIDE", [["SELENOIDE"]]),
    ("LLAVE PARA LAVAMANOS", [["LLAVE"]]),
    ("SENSOR O SONDA", [["SONDA", "SENSOR"]]),
    ("TERMOSTATOS / TERMISTORES", [["TERMOSTATO", "TERMISTOR"]]),
    ("RESISTENCIAS", [["RESISTENCIA"]]),
    ("CHAPAS Y BISAGRAS", [["BISAGRA", "CHAPA"]]),
    ("JABONERAS", [["JABONERA"]]),
    ("LAMPARAS Y FOCOS", [["FOCO", "LAMPARA", "LUMINARIA"]]),
    ("REPARACIONES MAYORES", [["PINTURA", "PINTADO", "RESANE", "REPARACIONES"]]),
    ("tuberias", [["TUBERIA"]]),
]
DEFAULT_CATEGORY = "OTROS"

# Statuses and labels stored in the ticket and history tables.
TICKET_CLOSED = "REALIZADO"
TICKET_OPEN = "PENDIENTE"
HISTORY_CLOSED = "CLOSE"
NO_LOCATION = "SIN UBICACION"
OWNER_LABELS = ("CONTRATISTA", "CLIENTE", "PROVEEDOR")
ALL_VALUES = "TODOS"
