"""Column rules: text mining, HTML text, geo fields, roles and dates."""
