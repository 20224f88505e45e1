"""Run SQL against published tables as individual statements, models or multi-model projects."""
