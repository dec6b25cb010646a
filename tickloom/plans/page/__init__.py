"""The market page: its selection, symbol list, header, charts, rank table and converter."""
