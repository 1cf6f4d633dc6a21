SELECT id, mint, symbol FROM {{load_tokens}} WHERE is_new
