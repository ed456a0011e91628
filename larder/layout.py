"""The curated layout of the product catalogue and the role of every feed column.

The feed is one wide, all-text table. The curated layout splits it into 19 tables that
all start with the product ``id``. Six tables hold one row per product, twelve hold one
row per product and list item, and ``brands_infos`` mixes both (an exploded brand list
next to the scalar brand owner).
"""

from __future__ import annotations

# The 115 nutrition measures, per 100 g, in the order of the curated
# ``nutritional_values`` table (each name takes the suffix ``_100g``).
MEASURE_STEMS = (
    "energy_kj energy_kcal energy energy_from_fat fat saturated_fat butyric_acid "
    "caproic_acid caprylic_acid capric_acid lauric_acid myristic_acid palmitic_acid "
    "stearic_acid arachidic_acid behenic_acid lignoceric_acid cerotic_acid montanic_acid "
    "melissic_acid unsaturated_fat monounsaturated_fat omega_9_fat polyunsaturated_fat "
    "omega_3_fat omega_6_fat alpha_linolenic_acid eicosapentaenoic_acid docosahexaenoic_acid "
    "linoleic_acid arachidonic_acid gamma_linolenic_acid dihomo_gamma_linolenic_acid oleic_acid "
    "elaidic_acid gondoic_acid mead_acid erucic_acid nervonic_acid trans_fat cholesterol "
    "carbohydrates sugars added_sugars sucrose glucose fructose lactose maltose "
    "maltodextrins starch polyols erythritol fiber soluble_fiber insoluble_fiber proteins "
    "casein serum_proteins nucleotides salt added_salt sodium alcohol vitamin_a "
    "beta_carotene vitamin_d vitamin_e vitamin_k vitamin_c vitamin_b1 vitamin_b2 vitamin_pp "
    "vitamin_b6 vitamin_b9 folates vitamin_b12 biotin pantothenic_acid silica bicarbonate "
    "potassium chloride calcium phosphorus iron magnesium zinc copper manganese "
    "fluoride selenium chromium molybdenum iodine caffeine taurine ph "
    "fruits_vegetables_nuts fruits_vegetables_nuts_dried fruits_vegetables_nuts_estimate "
    "fruits_vegetables_nuts_estimate_from_ingredients collagen_meat_protein_ratio cocoa chlorophyl "
    "glycemic_index water_hardness choline phylloquinone beta_glucan inositol carnitine "
    "sulphate nitrate acidity"
).split()
MEASURES = tuple(f"{stem}_100g" for stem in MEASURE_STEMS)


# Columns of the feed export in order: descriptive columns, the 115 measures, then the two
# carbon footprints.
FEED_COLUMNS = tuple((
    "code url creator created_t created_datetime last_modified_t last_modified_datetime "
    "last_modified_by last_updated_t last_updated_datetime product_name "
    "abbreviated_product_name generic_name quantity packaging packaging_tags packaging_fr "
    "packaging_text brands brands_tags brand_owner owner categories categories_tags "
    "categories_fr origins origins_tags origins_fr manufacturing_places "
    "manufacturing_places_tags labels labels_tags labels_fr emb_codes emb_codes_tags "
    "cities_tags purchase_places stores countries countries_tags countries_fr "
    "ingredients_text ingredients_tags ingredients_analysis_tags allergens traces traces_tags "
    "traces_fr serving_size additives_n additives_tags additives_fr nutriscore_score "
    "nutriscore_grade nova_group pnns_groups_1 pnns_groups_2 food_groups food_groups_tags "
    "food_groups_fr states states_tags states_fr environmental_score_score "
    "environmental_score_grade nutrient_levels_tags popularity_tags no_nutrition_data "
    "data_quality_errors_tags completeness last_image_t last_image_datetime main_category "
    "main_category_fr image_url image_small_url "
).split()) + MEASURES + ("carbon_footprint_100g", "carbon_footprint_from_meat_or_fish_100g")

# Curated tables: name, then its columns after ``id``, in table order.
TABLES: dict[str, tuple[str, ...]] = {
    "product_infos": ("code", "url", "product_name", "abbreviated_product_name",
                      "generic_name", "owner", "image_url"),
    "brands_infos": ("brands_tags", "brand_owner"),
    "metadata_infos": ("creator", "created_datetime", "last_modified_datetime",
                       "last_modified_by", "last_updated_datetime", "last_image_datetime"),
    "nova_infos": ("nova_group", "pnns_groups_1", "pnns_groups_2"),
    "environmental_infos": ("environmental_score_grade", "environmental_score_score",
                            "carbon_footprint_100g", "carbon_footprint_from_meat_or_fish_100g"),
    "nutritional_infos": ("nutriscore_grade", "nutriscore_score"),
    "categories": ("categories_tags",),
    "origins": ("origins_tags",),
    "labels": ("labels_tags",),
    "purchase_places": ("countries_fr",),
    "ingredients": ("ingredients_tags",),
    "ingredients_anal": ("ingredients_analysis_tags",),
    "packaging": ("packaging_tags",),
    "nutrient_tags": ("nutrient_levels_tags",),
    "allergens": ("allergens",),
    "traces": ("traces_tags",),
    "additives": ("additives_tags",),
    "food_groups": ("food_groups_tags",),
    "nutritional_values": MEASURES,
}

# Comma-separated list columns of the feed (39). ``fr`` is the feed's language.
LIST_COLUMNS = (
    "brands_tags", "cities_tags", "data_quality_errors_tags", "ingredients_tags",
    "ingredients_analysis_tags", "manufacturing_places_tags", "nutrient_levels_tags",
    "popularity_tags",
    "categories", "categories_tags", "categories_fr",
    "countries", "countries_tags", "countries_fr",
    "labels", "labels_tags", "labels_fr",
    "origins", "origins_tags", "origins_fr",
    "states", "states_tags", "states_fr",
    "traces", "traces_tags", "traces_fr",
    "emb_codes", "emb_codes_tags",
    "additives_tags", "additives_fr",
    "food_groups_tags", "food_groups_fr",
    "packaging", "packaging_tags", "packaging_fr", "packaging_text",
    "allergens", "purchase_places", "stores",
)

# Columns whose blank value (after trimming) becomes the text 'unknown'.
UNKNOWN_COLUMNS = ("pnns_groups_1", "pnns_groups_2", "nutriscore_grade", "environmental_score_grade")

# Columns whose blank value (after trimming) becomes the four-letter text 'null'.
NULL_TEXT_COLUMNS = ("no_nutrition_data",)

# Numeric columns: cast from the untrimmed text, malformed text becomes NULL.
NUMERIC_COLUMNS = ("nutriscore_score", "environmental_score_score",
                   "carbon_footprint_100g", "carbon_footprint_from_meat_or_fish_100g") + MEASURES

# Characters stripped from both ends of a value: space and - ; \ * ? . ( ) ~ [ ] { }
TRIM_CHARACTERS = " -;\\*?.()~[]{}"

# Valid nutrition grades, used as training labels.
GRADES = ("a", "b", "c", "d", "e")

# The eight features of the grade model, in model order.
GRADE_FEATURES = ("proteins_100g", "sugars_100g", "carbohydrates_100g", "energy_kcal_100g",
                  "fat_100g", "fiber_100g", "saturated_fat_100g", "salt_100g")

ONE_ROW_TABLES = tuple(t for t, cols in TABLES.items() if not any(c in LIST_COLUMNS for c in cols))
TAG_TABLES = tuple(t for t in TABLES if t not in ONE_ROW_TABLES)


def list_column_of(table: str) -> str | None:
    """The exploded list column of a curated table, or None for one-row-per-product tables."""
    for c in TABLES[table]:
        if c in LIST_COLUMNS:
            return c
    return None


def curated_columns() -> tuple[str, ...]:
    """Every feed column used by at least one curated table, in layout order."""
    seen: dict[str, None] = {}
    for cols in TABLES.values():
        for c in cols:
            seen.setdefault(c, None)
    return tuple(seen)
