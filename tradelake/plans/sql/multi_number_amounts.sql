SELECT line_id, ingest_month, valor_fob_usd, tokens, token_sum FROM lines WHERE len(tokens) > 1
