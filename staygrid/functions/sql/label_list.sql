-- A JSON array of labels, tidied and lower-cased before it is read.
try(from_json(lower({tidy}), '["VARCHAR"]'))
