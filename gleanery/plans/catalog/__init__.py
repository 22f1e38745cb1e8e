"""The shop catalog pipeline, from listing pages through the page archive to the price ledger."""
