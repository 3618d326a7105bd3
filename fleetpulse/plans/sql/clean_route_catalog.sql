SELECT code, name, row_no FROM clean_catalog
