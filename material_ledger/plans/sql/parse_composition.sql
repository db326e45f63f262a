SELECT article_id, composition_label, components, component_count, alias_used FROM readings
