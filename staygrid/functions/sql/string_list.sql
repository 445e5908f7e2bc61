-- A JSON array as a list of texts; null for anything else.
try(from_json({json}, '["VARCHAR"]'))
