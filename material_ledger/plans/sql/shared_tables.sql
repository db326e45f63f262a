-- Weights are exact whole numbers here: percent × grams × units, which is 1/100000 kg.
WITH
material_codes AS (
    SELECT DISTINCT property_code
    FROM article_properties
    WHERE property_code IS NOT NULL
      AND (lower(property_desc) LIKE '%materiaal%' OR lower(property_desc) LIKE '%material%')
),
material_rows AS (
    SELECT * FROM article_properties
    WHERE property_code = 'Y02' OR property_code IN (FROM material_codes)
),
cleaned AS (
    SELECT article_id, property_code,
           if(property_code = 'Y02', 'Y02 - materiaal',
              property_code || ' - ' || replace(lower(property_desc), '.', '')) AS code_desc,
           replace(lower(property_text), '.', '') AS property_text
    FROM material_rows
),
cells AS (
    SELECT article_id, code_desc, min(property_text) AS text FROM cleaned GROUP BY ALL
),
materials AS (
    SELECT article_id,
           min(text) FILTER (code_desc = 'Y02 - materiaal') AS composition_label,
           min(text) FILTER (code_desc = 'QBC - materiaal') AS general_material,
           list_sort(list_distinct(list(
               if(code_desc IN ('Y02 - materiaal', 'QBC - materiaal'), NULL, text)))) AS others
    FROM cells GROUP BY ALL
),
article_labels AS (
    SELECT article_id, min(replace(lower(property_text), '.', '')) AS composition_label
    FROM article_properties
    WHERE property_code = 'Y02' AND article_id IS NOT NULL
    GROUP BY ALL
),
label_edits AS (
    SELECT DISTINCT article_id, change_id, changed_at, change_type,
           if(change_type = 'delete', NULL, replace(lower(property_text), '.', ''))
               AS composition_label
    FROM property_changes WHERE property_code = 'Y02'
),
last_label_edits AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS edit_count
    FROM label_edits
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY changed_at DESC, change_id DESC) = 1
),
edited_labels AS (
    SELECT article_id, composition_label FROM last_label_edits
    UNION ALL
    FROM article_labels ANTI JOIN last_label_edits USING (article_id)
),
label_states AS (
    SELECT article_id, NULL::TIMESTAMP AS valid_from, composition_label
    FROM (SELECT article_id FROM article_labels UNION SELECT article_id FROM label_edits)
    LEFT JOIN article_labels USING (article_id)
    UNION ALL
    SELECT article_id, changed_at, composition_label
    FROM label_edits
    QUALIFY change_id = max(change_id) OVER (PARTITION BY article_id, changed_at)
),
label_versions AS (
    SELECT article_id, (row_number() OVER in_time - 1)::INT AS version_number, composition_label,
           valid_from, lead(valid_from) OVER in_time AS valid_to
    FROM (
        FROM label_states
        QUALIFY valid_from IS NULL OR composition_label IS DISTINCT FROM
            lag(composition_label) OVER (PARTITION BY article_id ORDER BY valid_from NULLS FIRST)
    )
    WINDOW in_time AS (PARTITION BY article_id ORDER BY valid_from NULLS FIRST)
),
lexicon AS (
    SELECT term, alias IS NOT NULL AS is_alias, coalesce(a.material, term) AS material,
           coalesce(a.material, term) IN (FROM material_vocabulary) AS is_known
    FROM (SELECT alias AS term FROM material_aliases UNION FROM material_vocabulary)
    LEFT JOIN material_aliases a ON alias = term
),
text_tokens AS (
    SELECT text, (place - 1)::INT AS part_index,
           nullif(regexp_extract(part, '([0-9]+)%', 1), '')::HUGEINT AS stated,
           trim(regexp_replace(part, '[\p{Nd}%]+|[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g')) AS words
    FROM (SELECT property_text AS text FROM cleaned
          UNION SELECT composition_label FROM label_edits),
         unnest(regexp_split_to_array(text, '[,/]')) WITH ORDINALITY AS split(part, place)
    WHERE text <> ''
),
text_parts AS (
    SELECT t.*, coalesce(stated, 100) AS percentage, coalesce(is_alias, false) AS is_alias,
           coalesce(material, term) AS material, coalesce(is_known, false) AS is_known
    FROM (SELECT *, ascii_fold(words) AS term FROM text_tokens) t LEFT JOIN lexicon USING (term)
),
text_mixes AS (
    SELECT text, material, sum(percentage) AS percentage FROM text_parts WHERE is_known GROUP BY ALL
),
text_main_materials AS (
    SELECT text, first(material ORDER BY percentage DESC, material) AS material
    FROM text_mixes GROUP BY text
),
text_readings AS (
    SELECT text,
           string_agg(material || ' - ' || percentage, '; ' ORDER BY part_index) FILTER (is_known)
               AS components,
           count(*) FILTER (is_known) AS component_count,
           sum(percentage) FILTER (is_known) AS percentage_sum,
           bool_or(is_alias) AS alias_used
    FROM text_parts GROUP BY text
),
-- Decimal marks become an upper-case D, which a lower-cased text can't hold. Marks that share a
-- digit, as in 1.2.3, need the second replacement.
decimal_texts AS (
    SELECT DISTINCT property_text,
           replace(regexp_replace(regexp_replace(lower(property_text),
               '([0-9])[.,]([0-9])', '\1D\2', 'g'),
               '([0-9])[.,]([0-9])', '\1D\2', 'g'), '.', '') AS text
    FROM article_properties
    WHERE property_code = 'Y02' AND property_text <> ''
),
decimal_tokens AS (
    SELECT property_text, place,
           regexp_extract(part, '([0-9]+(D[0-9]+)?)[\t-\r\x1c-\x20\x85\p{Z}]*%', 1) AS number,
           trim(regexp_replace(
               replace(part, 'D', ''), '[\p{Nd}%]+|[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g')) AS words
    FROM decimal_texts,
         unnest(regexp_split_to_array(text, '[,/]')) WITH ORDINALITY AS split(part, place)
),
decimal_components AS (
    SELECT property_text, place, material,
           if(number = '', '100', replace(number, 'D', '.'))::DOUBLE AS percentage
    FROM (SELECT *, ascii_fold(words) AS term FROM decimal_tokens) JOIN lexicon USING (term)
    WHERE is_known
),
parts AS (
    SELECT article_id, p.* FROM article_labels JOIN text_parts p ON text = composition_label
),
mixes AS (
    SELECT article_id, material, percentage
    FROM article_labels JOIN text_mixes ON text = composition_label
),
readings AS (
    SELECT article_id, composition_label, coalesce(components, '') AS components,
           coalesce(component_count, 0)::INT AS component_count,
           coalesce(alias_used, false) AS alias_used, percentage_sum
    FROM article_labels LEFT JOIN text_readings ON text = composition_label
),
terms AS (
    SELECT term, is_alias, material, is_known,
           count(*) AS part_count, count(DISTINCT article_id) AS article_count
    FROM parts WHERE term <> '' GROUP BY ALL
),
catalogue AS (
    SELECT *, coalesce(article_gross_weight_num, 0)::HUGEINT AS grams,
           coalesce(mcc_3_name IN (FROM scope_categories), false) AS category_listed,
           coalesce(preferred_supplier_name IN (FROM scope_suppliers), false) AS supplier_listed,
           business_model_desc IS NOT DISTINCT FROM 'Private label' AS is_private_label
    FROM articles
),
declarable AS (
    FROM catalogue WHERE category_listed AND supplier_listed AND is_private_label
),
country_facts AS (
    SELECT *, coalesce(net_despatch_qty, 0) AS units
    FROM article_day WHERE country_code IN ('NL', 'BE')
),
facts AS (
    FROM country_facts WHERE year(date_date) = 2025
),
quantities AS (
    SELECT article_id, country_code,
           coalesce(sum(actualised_sales_qty), 0)::BIGINT AS actualised_sales_qty,
           sum(units)::BIGINT AS net_despatch_qty
    FROM facts GROUP BY ALL
),
base AS (
    SELECT *, coalesce(component_count > 0, false) AS is_matched,
           coalesce(category_listed AND supplier_listed, false) AS is_listed,
           coalesce(grams, 0) * net_despatch_qty AS gross_grams
    FROM quantities LEFT JOIN catalogue USING (article_id) LEFT JOIN readings USING (article_id)
),
all_lines AS (
    SELECT *, if(is_matched, 'matched', 'unmatched') AS report,
           coalesce(percentage, 100) * gross_grams AS weight,
           sign(weight) * ((abs(weight) + 500) // 1000) AS hundredths,
           hundredths / 100 AS total_weight
    FROM base LEFT JOIN mixes USING (article_id)
),
declared_lines AS (
    FROM all_lines WHERE is_listed AND (is_private_label OR NOT is_matched)
),
matched_lines AS (
    FROM declared_lines WHERE is_matched
),
relabelled_lines AS (
    SELECT article_id, country_code, material, percentage * grams * net_despatch_qty AS weight,
           sign(weight) * ((abs(weight) + 500) // 1000) AS hundredths
    FROM quantities
    JOIN declarable USING (article_id)
    JOIN edited_labels USING (article_id)
    JOIN text_mixes ON text = composition_label
),
fact_weights AS (
    SELECT *, percentage * grams * units AS weight
    FROM country_facts JOIN declarable USING (article_id) JOIN mixes USING (article_id)
),
group_weights AS (
    SELECT mcc_1_name, bss_2_name, material, sum(weight) AS weight,
           sum(sum(weight)) OVER category_group AS group_weight,
           mcc_1_name IS NOT NULL AND bss_2_name IS NOT NULL
               AND bool_or(material IN ('polyester', 'katoen', 'viscose')) OVER category_group
               AS group_has_target
    FROM all_lines
    WHERE is_matched AND is_private_label
    GROUP BY mcc_1_name, bss_2_name, material
    WINDOW category_group AS (PARTITION BY mcc_1_name, bss_2_name)
),
name_keys AS (
    SELECT name, lower(regexp_replace(ascii_fold(name), '[^A-Za-z0-9]', '', 'g')) AS name_key
    FROM (SELECT preferred_supplier_name AS name FROM articles UNION FROM scope_suppliers)
    WHERE name IS NOT NULL
)
