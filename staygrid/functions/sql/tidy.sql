-- Text without outer spaces and with single spaces inside; null if nothing is left.
nullif(regexp_replace(regexp_replace({text}, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '[ \t\n\f\r]+', ' ', 'g'), '')
