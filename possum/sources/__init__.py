"""Sources: landed export tables, export documents and the POS service."""
