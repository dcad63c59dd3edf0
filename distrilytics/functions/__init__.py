"""Column expressions shared by the reports; all run inside whole-stage codegen
except ``names.normal_name``, which needs Unicode normalisation."""
