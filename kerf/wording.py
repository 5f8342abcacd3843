"""Spanish string constants and date formats for the reports and their emails."""

DISPLAY_DATE_FORMAT = "dd/MM/yyyy"
FILE_DATE_FORMAT = "dd-MM-yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"

# Placeholder for the report date in a report's base name.
DATE_PLACEHOLDER = "date"
DEFAULT_REPORT_NAME = "reporte_%s.pdf"
CHART_NAME = "grafico_%s_%s.png"

SUBJECT = "Reporte Pantógrafos (%s)"
SIGNATURE = "--- Email generado de forma automática ---"
IDLE_DAY_MESSAGE = "No se registraron movimientos en la fecha."

TITLE = "Reporte Diario de Pantógrafos"
GENERATED_ON = "Fecha de generación: %s"
REPORTED_DAY = "Fecha de Informe: %s"

OPERATION_LINE = "Tiempo de operación: %s min. (%s hs.)"
MOTION_LINE = "Tiempo en movimiento: %s min. (%s hs.)"
STOPPED_LINE = "Tiempo en detención: %s min. (%s hs.)"
CYCLES_LINE = "N° de ciclos: %s"
IDLE_MACHINE_MESSAGE = "No se registraron movimientos en la fecha de reporte."

PROGRAMS_TITLE = "Resumen por Código G"
PROGRAMS_HEADER = (
    "Código G",
    "Ciclos",
    "Duración prom. (min)",
    "Movimiento prom. (min)",
    "Detención prom. (min)",
)
NO_PROGRAM_IN_SUMMARY = "Sin definir"

DETAIL_TITLE = "Desglose de Ciclos"
DETAIL_HEADER = (
    "Ciclo N°",
    "Inicio",
    "Fin",
    "Duración (min)",
    "Estado",
    "Usuario",
    "Código G",
)
NO_PROGRAM_IN_DETAIL = "-"

CHART_TITLE = "Operaciones de máquina"
TIME_AXIS = "Hora"
POSITION_AXIS = "Posición (mm)"
VELOCITY_AXIS = "Velocidad (mm/s)"
