-- The first five rows in key order, nulls first.
SELECT filename, emotion, timestamp, [feature0, feature1, feature2, feature3, feature4, feature5, feature6, feature7, feature8, feature9, feature10, feature11, feature12, feature13, feature14, feature15, feature16, feature17, feature18, feature19, feature20, feature21, feature22, feature23, feature24, feature25, feature26, feature27, feature28, feature29, feature30, feature31, feature32, feature33, feature34, feature35, feature36, feature37, feature38, feature39, feature40, feature41, feature42, feature43, feature44, feature45, feature46, feature47, feature48, feature49, feature50, feature51, feature52, feature53, feature54, feature55, feature56, feature57, feature58, feature59, feature60, feature61, feature62, feature63, feature64, feature65, feature66, feature67, feature68, feature69, feature70, feature71, feature72, feature73, feature74, feature75, feature76, feature77, feature78, feature79, feature80, feature81, feature82, feature83, feature84, feature85, feature86, feature87, feature88, feature89, feature90, feature91, feature92, feature93, feature94, feature95, feature96, feature97, feature98, feature99, feature100, feature101, feature102, feature103, feature104, feature105, feature106, feature107, feature108, feature109, feature110, feature111, feature112, feature113, feature114, feature115, feature116, feature117, feature118, feature119, feature120, feature121, feature122, feature123, feature124, feature125, feature126, feature127, feature128, feature129, feature130, feature131, feature132, feature133, feature134, feature135, feature136, feature137, feature138, feature139, feature140, feature141, feature142, feature143, feature144, feature145, feature146, feature147, feature148, feature149, feature150, feature151, feature152, feature153, feature154, feature155, feature156, feature157, feature158, feature159, feature160, feature161, feature162, feature163, feature164, feature165, feature166, feature167, feature168, feature169, feature170, feature171, feature172, feature173, feature174, feature175, feature176, feature177, feature178, feature179] AS features
FROM clip_features
ORDER BY filename NULLS FIRST, timestamp NULLS FIRST, feature0 NULLS FIRST, feature1 NULLS FIRST, feature2 NULLS FIRST, feature3 NULLS FIRST, feature4 NULLS FIRST, feature5 NULLS FIRST, feature6 NULLS FIRST, feature7 NULLS FIRST, feature8 NULLS FIRST, feature9 NULLS FIRST, feature10 NULLS FIRST, feature11 NULLS FIRST, feature12 NULLS FIRST, feature13 NULLS FIRST, feature14 NULLS FIRST, feature15 NULLS FIRST, feature16 NULLS FIRST, feature17 NULLS FIRST, feature18 NULLS FIRST, feature19 NULLS FIRST, feature20 NULLS FIRST, feature21 NULLS FIRST, feature22 NULLS FIRST, feature23 NULLS FIRST, feature24 NULLS FIRST, feature25 NULLS FIRST, feature26 NULLS FIRST, feature27 NULLS FIRST, feature28 NULLS FIRST, feature29 NULLS FIRST, feature30 NULLS FIRST, feature31 NULLS FIRST, feature32 NULLS FIRST, feature33 NULLS FIRST, feature34 NULLS FIRST, feature35 NULLS FIRST, feature36 NULLS FIRST, feature37 NULLS FIRST, feature38 NULLS FIRST, feature39 NULLS FIRST, feature40 NULLS FIRST, feature41 NULLS FIRST, feature42 NULLS FIRST, feature43 NULLS FIRST, feature44 NULLS FIRST, feature45 NULLS FIRST, feature46 NULLS FIRST, feature47 NULLS FIRST, feature48 NULLS FIRST, feature49 NULLS FIRST, feature50 NULLS FIRST, feature51 NULLS FIRST, feature52 NULLS FIRST, feature53 NULLS FIRST, feature54 NULLS FIRST, feature55 NULLS FIRST, feature56 NULLS FIRST, feature57 NULLS FIRST, feature58 NULLS FIRST, feature59 NULLS FIRST, feature60 NULLS FIRST, feature61 NULLS FIRST, feature62 NULLS FIRST, feature63 NULLS FIRST, feature64 NULLS FIRST, feature65 NULLS FIRST, feature66 NULLS FIRST, feature67 NULLS FIRST, feature68 NULLS FIRST, feature69 NULLS FIRST, feature70 NULLS FIRST, feature71 NULLS FIRST, feature72 NULLS FIRST, feature73 NULLS FIRST, feature74 NULLS FIRST, feature75 NULLS FIRST, feature76 NULLS FIRST, feature77 NULLS FIRST, feature78 NULLS FIRST, feature79 NULLS FIRST, feature80 NULLS FIRST, feature81 NULLS FIRST, feature82 NULLS FIRST, feature83 NULLS FIRST, feature84 NULLS FIRST, feature85 NULLS FIRST, feature86 NULLS FIRST, feature87 NULLS FIRST, feature88 NULLS FIRST, feature89 NULLS FIRST, feature90 NULLS FIRST, feature91 NULLS FIRST, feature92 NULLS FIRST, feature93 NULLS FIRST, feature94 NULLS FIRST, feature95 NULLS FIRST, feature96 NULLS FIRST, feature97 NULLS FIRST, feature98 NULLS FIRST, feature99 NULLS FIRST, feature100 NULLS FIRST, feature101 NULLS FIRST, feature102 NULLS FIRST, feature103 NULLS FIRST, feature104 NULLS FIRST, feature105 NULLS FIRST, feature106 NULLS FIRST, feature107 NULLS FIRST, feature108 NULLS FIRST, feature109 NULLS FIRST, feature110 NULLS FIRST, feature111 NULLS FIRST, feature112 NULLS FIRST, feature113 NULLS FIRST, feature114 NULLS FIRST, feature115 NULLS FIRST, feature116 NULLS FIRST, feature117 NULLS FIRST, feature118 NULLS FIRST, feature119 NULLS FIRST, feature120 NULLS FIRST, feature121 NULLS FIRST, feature122 NULLS FIRST, feature123 NULLS FIRST, feature124 NULLS FIRST, feature125 NULLS FIRST, feature126 NULLS FIRST, feature127 NULLS FIRST, feature128 NULLS FIRST, feature129 NULLS FIRST, feature130 NULLS FIRST, feature131 NULLS FIRST, feature132 NULLS FIRST, feature133 NULLS FIRST, feature134 NULLS FIRST, feature135 NULLS FIRST, feature136 NULLS FIRST, feature137 NULLS FIRST, feature138 NULLS FIRST, feature139 NULLS FIRST, feature140 NULLS FIRST, feature141 NULLS FIRST, feature142 NULLS FIRST, feature143 NULLS FIRST, feature144 NULLS FIRST, feature145 NULLS FIRST, feature146 NULLS FIRST, feature147 NULLS FIRST, feature148 NULLS FIRST, feature149 NULLS FIRST, feature150 NULLS FIRST, feature151 NULLS FIRST, feature152 NULLS FIRST, feature153 NULLS FIRST, feature154 NULLS FIRST, feature155 NULLS FIRST, feature156 NULLS FIRST, feature157 NULLS FIRST, feature158 NULLS FIRST, feature159 NULLS FIRST, feature160 NULLS FIRST, feature161 NULLS FIRST, feature162 NULLS FIRST, feature163 NULLS FIRST, feature164 NULLS FIRST, feature165 NULLS FIRST, feature166 NULLS FIRST, feature167 NULLS FIRST, feature168 NULLS FIRST, feature169 NULLS FIRST, feature170 NULLS FIRST, feature171 NULLS FIRST, feature172 NULLS FIRST, feature173 NULLS FIRST, feature174 NULLS FIRST, feature175 NULLS FIRST, feature176 NULLS FIRST, feature177 NULLS FIRST, feature178 NULLS FIRST, feature179 NULLS FIRST, emotion NULLS FIRST
LIMIT 5
