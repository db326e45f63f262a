SELECT article_id, version_number, composition_label, valid_from, valid_to FROM label_versions
