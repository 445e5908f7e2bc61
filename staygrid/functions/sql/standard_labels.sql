-- The list of standard labels that one label stands for.
CASE
    WHEN contains({label}, 'hdtv') AND regexp_matches({label}, 'netflix|hbo|amazon prime')
        THEN if(contains({label}, 'cable'), ['smart tv', 'cable tv'], ['smart tv'])
    WHEN contains({label}, 'standard cable') THEN ['cable tv']
    WHEN regexp_matches({label}, 'body soap|conditioner|shampoo|shower gel') THEN ['shower essentials']
    WHEN contains({label}, 'baking sheet') THEN ['cooking basics']
    WHEN contains({label}, 'coffee machine') THEN ['coffee maker']
    ELSE [{label}]
END
