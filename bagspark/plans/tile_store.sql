-- After one write of the whole table the store holds every row unchanged.
SELECT tile_id, preset, slide, tile_idx, loc_x, loc_y, width, height, pixels FROM tile_pixels
