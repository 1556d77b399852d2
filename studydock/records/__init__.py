"""Convert landed lines to table rows: parsing, the record schema and flattening."""
