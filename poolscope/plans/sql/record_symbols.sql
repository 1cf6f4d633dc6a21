-- `records`, which the outer statement defines, with the symbols on both sides of each name's last hyphen.
SELECT *,
    if(contains(name, '-'), regexp_extract(name, '(?s)^(.*)-', 1), NULL) AS symbol_x,
    if(contains(name, '-'), regexp_extract(name, '[^-]*$'), NULL) AS symbol_y
FROM records
