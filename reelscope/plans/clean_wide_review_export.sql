-- The expert_reviews_wide export cleaned: scrubbed text, entirely empty rows removed.
SELECT
    nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(translate("url", chr(13) || chr(10), '  '), '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '"', '', 'g'), '^\|+', ''), '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '') AS url,
    "idvscore" AS idvscore,
    nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(translate("reviewer", chr(13) || chr(10), '  '), '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '"', '', 'g'), '^\|+', ''), '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '') AS reviewer,
    nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(translate("dateP", chr(13) || chr(10), '  '), '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '"', '', 'g'), '^\|+', ''), '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '') AS datep,
    nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(translate("rev", chr(13) || chr(10), '  '), '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '"', '', 'g'), '^\|+', ''), '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '') AS rev,
    "wc" AS wc,
    "analytic" AS analytic,
    "clout" AS clout,
    "authentic" AS authentic,
    "tone" AS tone,
    "wps" AS wps,
    "sixltr" AS sixltr,
    "dic" AS dic,
    "posemo" AS posemo,
    "negemo" AS negemo,
    "affect" AS affect,
    "otherp" AS otherp
FROM expert_reviews_wide
WHERE NOT ("url" IS NULL AND "idvscore" IS NULL AND "reviewer" IS NULL AND "dateP" IS NULL AND "rev" IS NULL AND "wc" IS NULL AND "analytic" IS NULL AND "clout" IS NULL AND "authentic" IS NULL AND "tone" IS NULL AND "wps" IS NULL AND "sixltr" IS NULL AND "dic" IS NULL AND "posemo" IS NULL AND "negemo" IS NULL AND "affect" IS NULL AND "otherp" IS NULL)
