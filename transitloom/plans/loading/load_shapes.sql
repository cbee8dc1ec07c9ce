FROM clean_shapes
