SELECT mint, * EXCLUDE (mint) FROM {{stack_token_sides}} ANTI JOIN tokens USING (mint) WHERE mint IS NOT NULL
